"""Embedding vectors as whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(df: DataFrame, vector_column: str, *others: Column) -> DataFrame:
    """The other columns and `x`, the vector's components times 256, rounded down.

    Left out are vectors that are null or empty, hold null or non-finite
    components, differ in length from most others, or are so long that their
    products would not fit a 64-bit number.
    """
    vector = F.col(vector_column).cast("array<double>")
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = (df.select(*others, vector.alias("vector")).filter(F.forall("vector", fine) & (F.size("vector") > 0))
            .filter(F.aggregate("vector", F.lit(0.0), lambda s, c: s + (c * SCALE) * (c * SCALE)) < 2.0 ** 62))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    names = [c for c in rows.columns if c != "vector"]
    return rows.filter(F.size("vector") == F.lit(size)).select(*names, F.transform("vector", lambda c: F.floor(c * SCALE)).alias("x"))


def matrix(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    return cells.flatten().to_numpy().reshape(len(cells), -1)
