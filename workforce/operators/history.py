"""Dated versions of each employee's record, from successive HR extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.loads import typed_feed
from workforce.sources.tables import EMPLOYEE_COLUMNS


def employee_history(feed: DataFrame) -> DataFrame:
    """What the extracts say of each employee, and from when until when it held.

    A missing or empty value leaves the earlier one in place, and an extract
    that changes nothing starts no new version.  Where an id has several rows in one
    extract, the one whose converted columns are smallest in schema order
    counts, nulls last.  The latest version has no end.
    """
    rest = EMPLOYEE_COLUMNS[1:]
    order = F.struct(*(x for c in rest for x in (F.col(c).isNull(), F.col(c))))
    # Repeated rows are combined before they move, so an id has one row per extract in the window.
    rows = (typed_feed(feed, keep=("extracted_at",)).groupBy("employee_id", "extracted_at")
            .agg(F.min_by(F.struct(*rest), order).alias("new")).select("employee_id", "extracted_at", "new.*"))
    by_time = Window.partitionBy("employee_id").orderBy("extracted_at")
    given = lambda c: F.when(F.col(c).cast("string") != "", F.col(c))
    filled = rows.select("employee_id", "extracted_at", F.struct(
        *(F.coalesce(F.last(given(c), ignorenulls=True).over(by_time), F.first(c).over(by_time)).alias(c) for c in rest)).alias("record"))
    changed = (filled.withColumn("same", F.col("record").eqNullSafe(F.lag("record").over(by_time)))
               .where(~F.col("same")))
    return changed.select("employee_id", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(by_time).alias("valid_to"), "record.*")
