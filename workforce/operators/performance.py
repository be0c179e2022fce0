"""Review history: resolved scores, consecutive deltas, trends and streaks.

Ordering inside an employee's history is (review_date, id).  The placeholder
id of unresolved reviews holds a large share of all rows, so no step may
group one employee's history into one task.  Positions and predecessor
scores come from a range-partitioned sort of the whole table (see
:func:`order_reviews`); the per-employee summary is then a plain aggregation
that Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.functions.labels import (HIGH_SCORE, LOW_SCORE, NO_SCORES_DEFAULT, TREND_WINDOW,
                                        label_score, score_word, trend_direction)
from workforce.functions.numeric import round_decimal_even
from workforce.functions.text import full_name
from workforce.operators.ranking import global_rank, top_n
from workforce.session import checkpoint_root

SCORE_TYPE = "decimal(4,2)"
ATTRIBUTES = ("first_name", "last_name", "department", "job_title", "state")


def resolve_scores(reviews: DataFrame, any_score: bool | None = None) -> DataFrame:
    """Reviews with a valid date and a resolved decimal score.

    The stored score wins; otherwise the label's score by exact match.  Other
    labels stay null, unless no review carries a stored score at all, in which
    case they get the neutral default.  That test is an uncorrelated EXISTS
    subquery, evaluated once; ``any_score`` supplies it when the reviews at
    hand are only part of the table.
    """
    dated = reviews.where(F.col("review_date").isNotNull())
    if any_score is None:
        any_score = dated.where(F.col("score").isNotNull()).exists()
    else:
        any_score = F.lit(bool(any_score))
    resolved = F.coalesce(F.col("score").cast(SCORE_TYPE), label_score(F.col("performance")).cast(SCORE_TYPE),
                          F.when(~any_score, F.lit(NO_SCORES_DEFAULT).cast(SCORE_TYPE)))
    return dated.select("id", "employee_id", "review_date", F.year("review_date").alias("review_year"),
                        "performance", resolved.alias("score"))


def _newest_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each employee's reviews from the latest on, and give each the score before it.

    The batches are one partition, sorted by employee and from new to old.  Only
    its last row is held back until the next one is known, so memory doesn't
    depend on how many reviews an employee has.  Added are the partition, the
    place within it, the older score, and whether the row belongs to the first
    employee, ends an employee's rows, and ends the partition.
    """
    part = TaskContext.get().partitionId()
    held, place, first = None, 0, True

    def numbered(rows: pa.RecordBatch, places, older: pa.Array, of_first, ends, last: bool) -> pa.RecordBatch:
        more = {"_part": pa.repeat(pa.scalar(part, pa.int32()), len(rows)), "_place": pa.array(places), "_older": older,
                "_first": pa.array(of_first), "_ends": pa.array(ends), "_last": pa.repeat(last, len(rows))}
        return pa.RecordBatch.from_arrays([*rows.columns, *more.values()], [*rows.schema.names, *more])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        ids, index = pc.fill_null(rows["employee_id"], "\0"), np.arange(len(rows))
        ends = pc.not_equal(ids[:-1], ids[1:]).to_numpy(zero_copy_only=False)
        start = np.maximum.accumulate(np.where(np.append(False, ends), index, 0))
        places = index - start + np.where(start == 0, max(place, 1), 1)
        of_first = (start == 0) & first
        if len(rows) > 1:
            older = pc.if_else(pa.array(ends), pa.scalar(None, rows["score"].type), rows["score"][1:])
            yield numbered(rows[:-1], places[:-1], older, of_first[:-1], ends, False)
        held, place, first = rows[-1:], places[-1], bool(of_first[-1])
    if held is not None:
        yield numbered(held, [place], pa.nulls(1, held["score"].type), [first], [True], True)


def order_reviews(resolved: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``prev_score`` and ``pos_from_end`` (1 = latest).

    1. Spark range-partitions and sorts the reviews by employee, newest first;
       the key is unique, so even the placeholder id's reviews are spread
       evenly over partitions.
    2. One pass over each partition counts every employee's reviews.
    3. Employees whose reviews cross a partition edge (at most two per
       partition) get the count of the partitions before, and the older score
       from the next, out of a small table, broadcast with that bound.
    """
    checkpoint_root(resolved.sparkSession)
    order = (F.col("employee_id"), F.desc("review_date"), F.desc("id"))
    # Without an explicit count, adaptive execution merges neighbouring range
    # partitions up to its advisory size; merged partitions keep the order.
    ranged = resolved.repartitionByRange(*order) if partitions is None else resolved.repartitionByRange(partitions, *order)
    added = T.StructType.fromDDL("_part int, _place long, _older decimal(4,2), _first boolean, _ends boolean, _last boolean")
    walked = ranged.sortWithinPartitions(*order).mapInArrow(_newest_first, T.StructType(resolved.schema.fields + added.fields)).checkpoint()

    opens = F.col("_first") & (F.col("_place") == 1)
    edges = (walked.where(opens | (F.col("_ends") & (F.col("_first") | F.col("_last")))).groupBy("_part", "employee_id")
             .agg(F.max("_place").alias("_n"), F.max(F.when(opens, F.col("score"))).alias("_top")))
    w = Window.partitionBy("employee_id").orderBy("_part")
    fix = edges.select("_part", "employee_id", F.lead("_top").over(w).alias("_next_top"),
                       F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    # At most two rows per partition: a bounded broadcast.
    joined = walked.join(F.broadcast(fix), ["_part", "employee_id"], "left")
    return joined.select(*resolved.columns, F.when(F.col("_last"), F.col("_next_top")).otherwise(F.col("_older")).alias("prev_score"),
                         (F.col("_place") + F.coalesce("_before", F.lit(0))).alias("pos_from_end"))


def _delta(score: Column, prev: Column) -> Column:
    return F.when(score.isNotNull() & prev.isNotNull(), round_decimal_even(score - prev, 2))


def _attributes(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", *ATTRIBUTES)


def performance_trends(reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per dated review with resolved score, year and change from the previous review."""
    return trends_from_ordered(order_reviews(resolve_scores(reviews)), employees)


def trends_from_ordered(ordered: DataFrame, employees: DataFrame) -> DataFrame:
    joined = ordered.join(_attributes(employees), "employee_id", "left")
    return joined.select(
        "id", "employee_id", *ATTRIBUTES, "review_date", F.col("review_year").cast("int"), "performance",
        F.col("score").cast("double").alias("score"),
        _delta(F.col("score"), F.col("prev_score")).alias("yoy_delta"))


def summarise_ordered(ordered: DataFrame) -> DataFrame:
    """Per-employee summary from ordered reviews.

    Numbers are aggregated by hash; the label is joined from the latest review,
    as aggregating text would sort all reviews.
    """
    s, place = F.col("score"), F.col("pos_from_end")
    recent = lambda k, value: F.max(F.when(place == k, value))
    agg = ordered.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(s).alias("_sum"), F.count(s).alias("_cnt"),
        *(recent(k, s).alias(f"_score_{k}") for k in range(1, TREND_WINDOW + 1)),
        recent(1, _delta(s, F.col("prev_score"))).alias("_delta"),
        F.min("review_year").alias("first_review_year"),
        F.max("review_year").alias("latest_review_year"),
        F.count_if((place <= TREND_WINDOW) & s.isNull()).alias("_nulls_k"),
        F.min(F.when(~F.coalesce(s >= HIGH_SCORE, F.lit(False)), place)).alias("_break_high"),
        F.min(F.when(~F.coalesce(s <= LOW_SCORE, F.lit(False)), place)).alias("_break_low"))
    latest = ordered.where(place == 1).select(F.col("employee_id").alias("_id"), F.col("performance").alias("latest_performance"))
    n, last = F.col("review_count"), F.col("_score_1")
    oldest = F.coalesce(*(F.when(n >= k, F.col(f"_score_{k}")) for k in range(TREND_WINDOW, 0, -1)))
    slope = (F.when(n == 1, F.lit(0).cast("decimal(10,4)"))
             .when(F.col("_nulls_k") > 0, F.lit(None).cast("decimal(10,4)"))
             .otherwise((last - oldest) / (F.least(n, F.lit(TREND_WINDOW)) - 1)))
    avg = F.when(F.col("_cnt") > 0, round_decimal_even(F.col("_sum") / F.col("_cnt"), 2))
    return agg.join(latest, F.col("employee_id").eqNullSafe(F.col("_id"))).select(
        "employee_id", "latest_performance",
        last.cast("double").alias("latest_score"),
        avg.alias("avg_score"),
        trend_direction(slope).alias("trend_direction"),
        round_decimal_even(slope, 3).alias("trend_slope"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("_delta")).alias("yoy_delta_latest"),
        F.coalesce(F.col("_break_high") - 1, n).cast("int").alias("high_performer_streak"),
        (F.coalesce(F.col("_break_low") - 1, n) >= 2).alias("at_risk_flag"),
        "review_count",
        F.col("first_review_year").cast("int"), F.col("latest_review_year").cast("int"))


SUMMARY_COLUMNS = ("employee_id", *ATTRIBUTES, "latest_performance", "latest_score", "avg_score",
                   "trend_direction", "trend_slope", "yoy_delta_latest", "high_performer_streak",
                   "at_risk_flag", "review_count", "first_review_year", "latest_review_year")


def attach_attributes(summary: DataFrame, employees: DataFrame) -> DataFrame:
    return summary.join(_attributes(employees), "employee_id", "left").select(*SUMMARY_COLUMNS)


def performance_summary(reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per reviewed employee id: latest, mean, trend, streaks, counts."""
    summary = summarise_ordered(order_reviews(resolve_scores(reviews)))
    return attach_attributes(summary, employees)


def score_by_year(trends: DataFrame) -> DataFrame:
    """Mean resolved score per review year over trend rows (or resolved reviews)."""
    s = F.col("score").cast(SCORE_TYPE)
    agg = trends.groupBy("review_year").agg(F.sum(s).alias("_sum"), F.count(s).alias("_cnt"),
                                            F.count(F.lit(1)).alias("reviews"))
    return agg.select("review_year",
                      F.when(F.col("_cnt") > 0, round_decimal_even(F.col("_sum") / F.col("_cnt"), 2)).alias("avg_score"),
                      "reviews")


def employee_year_scores(trends: DataFrame) -> DataFrame:
    s = F.col("score").cast(SCORE_TYPE)
    agg = trends.groupBy("employee_id", "review_year").agg(
        F.sum(s).alias("_sum"), F.count(s).alias("_cnt"), F.count(F.lit(1)).alias("reviews"))
    return agg.select("employee_id", "review_year",
                      F.when(F.col("_cnt") > 0, F.col("_sum").cast("double") / F.col("_cnt")).alias("avg_score"),
                      "reviews")


def trend_kpis(summary: DataFrame) -> DataFrame:
    d = F.col("trend_direction")
    return summary.agg(
        F.count_if(d == "Improving").alias("improving"), F.count_if(d == "Declining").alias("declining"),
        F.count_if(d == "Stable").alias("stable"), F.count_if(F.col("at_risk_flag")).alias("at_risk"),
        F.count_if(F.col("high_performer_streak") >= 3).alias("top_performers"),
        F.count(F.lit(1)).alias("employees"))


def declining_performers(summary: DataFrame, n: int = 20) -> DataFrame:
    top = top_n(summary.where(F.col("trend_direction") == "Declining"), n, [F.col("employee_id").asc()])
    return top.select(F.col("rank").cast("int"), "employee_id", "first_name", "last_name", "department",
                      "latest_score", "avg_score", "trend_direction", "yoy_delta_latest", "at_risk_flag")


def top_streak_performers(summary: DataFrame) -> DataFrame:
    ranked = global_rank(summary.select("employee_id", "first_name", "last_name", "high_performer_streak"),
                         [F.col("high_performer_streak").desc(), F.col("employee_id").asc()])
    return ranked.select("rank", "employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                         "high_performer_streak")


def at_risk_performers(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("at_risk_flag")).select(
        "employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "department", "latest_score", "trend_direction")


def score_labels(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("score").isNotNull()).select("id", "score", score_word(F.col("score")).alias("score_label"))


def reviews_with_employees(reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """Reviews whose employee id matches an employee exactly, with attributes."""
    joined = reviews.select("id", "employee_id", "review_date", "performance", "score").join(
        _attributes(employees), "employee_id", "inner")
    return joined.select("id", "employee_id", "first_name", "last_name", "department", "job_title", "state",
                         "review_date", "performance", "score")
