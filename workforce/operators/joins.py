"""Joins against lookup tables derived from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.session import checkpoint_root

# Largest derived lookup that is broadcast to every task.
MAX_BROADCAST_BYTES = 64 << 20


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join a lookup whose size is only known once it is computed.

    The lookup (an aggregate such as one benchmark per title, or one mean per
    department) is materialised once in the shared checkpoint folder and
    measured.  Up to ``max_bytes`` it is broadcast, so the big side is joined
    where it lies without being shuffled; beyond that the join is an ordinary
    shuffle join.
    """
    checkpoint_root(lookup.sparkSession)
    lookup = lookup.checkpoint()
    size = lookup.agg(F.sum(sum((_width(f.dataType, F.col(f"`{f.name}`")) for f in lookup.schema), F.lit(16)))).first()[0]
    if (size or 0) <= max_bytes:
        lookup = F.broadcast(lookup)
    return big.join(lookup, on, how)


def _width(kind: T.DataType, value: Column) -> Column:
    """Bytes that a value takes in a row."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.lit(8) + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.ArrayType):
        return F.lit(16) + F.coalesce(F.aggregate(value, F.lit(0).cast("long"), lambda s, x: s + _width(kind.elementType, x)), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((_width(f.dataType, value[f.name]) for f in kind), F.lit(16))
    return F.lit(16 if isinstance(kind, T.DecimalType) else 8)
