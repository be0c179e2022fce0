"""Top-k lists and global rank numbers without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.session import checkpoint_root


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with their position 1..n.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most n rows per partition, so only those rows meet in one place.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Position 1..N of every row in ``order`` (which must end in a unique key).

    The rows are range-partitioned and sorted by Spark; each row's position
    is its offset inside its sorted partition plus the number of rows in
    earlier partitions.  Only one count per partition is combined, so the
    work stays spread however many rows there are.  The sorted data is
    checkpointed to the shared folder so the counts and the rows agree even if
    an executor is lost and a stage is recomputed.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_row_id", F.monotonically_increasing_id())
                   .checkpoint())
    # monotonically_increasing_id puts the partition in the upper 31 bits and
    # the row's offset inside the partition in the lower 33.
    offset_in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    # One row per partition of the sorted data: a bounded broadcast.
    ranked = sorted_rows.join(F.broadcast(starts), "_part")
    return ranked.withColumn(rank_col, (F.col("_start") + offset_in_part + 1).cast("bigint")).drop(
        "_part", "_row_id", "_start")
