"""Addressing the rows of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_ID = 2**63 - 1
ROW = ["doc_order", "doc_key"]


def addressed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows as `doc` (a struct, so that no column name can clash), their text, and what tells them apart.

    Rows with equal ids and texts share an address.  Rows without an id come last.
    """
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("doc_order"),
        F.xxhash64(text_column).alias("doc_key"), F.col(text_column).cast("string").alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def let(value: Column, use) -> Column:
    """`use` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]
