"""Landed wage-service responses flattened to one annual wage per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the parts of a response the flattening reads.
RESPONSE_SCHEMA = (
    "status string, Results struct<series: array<struct<seriesID: string, "
    "data: array<struct<value: string>>>>>"
)

SUCCESS_STATUS = "REQUEST_SUCCEEDED"


def flatten_wages(responses: DataFrame) -> DataFrame:
    """One row per series with data in each successful response.

    Invalid JSON and unsuccessful statuses give no rows.  The wage is the
    first data point's value with commas removed: absent gives 0, text that
    is not a number gives null.  A series listed twice keeps its later entry
    with data.
    Everything is a per-row transform, so it never shuffles.
    """
    parsed = responses.withColumn("_r", F.when(_is_one_value("payload"), F.from_json("payload", RESPONSE_SCHEMA)))
    series = F.filter("_r.Results.series", lambda s: F.size(s["data"]) > 0)
    # Keep an element only when no later element has the same series id.
    last_per_id = F.filter(
        series,
        lambda s, i: ~F.exists(F.slice(series, i + 2, F.greatest(F.size(series) - i - 1, F.lit(0))),
                               lambda later: later["seriesID"].eqNullSafe(s["seriesID"])))
    exploded = (parsed
                .where(F.col("_r.status") == SUCCESS_STATUS)
                .select("response_id", "requested_at", "request_year",
                        F.explode(last_per_id).alias("s")))
    value = F.col("s.data")[0]["value"]
    wage = F.when(value.isNull(), F.lit(0.0)).otherwise(
        F.regexp_replace(value, ",", "").try_cast("double"))
    return exploded.select("response_id", "requested_at", "request_year",
                           F.col("s.seriesID").alias("series_id"), wage.alias("wage"))


def _is_one_value(column: str) -> Column:
    """Whether a text is one JSON value with nothing after it, which from_json alone would ignore.

    Text after the value breaks an array or an object put around it.
    """
    broken = lambda text: F.from_json(text, "x string, _corrupt_record string")["_corrupt_record"].isNotNull()
    value = F.col(column)
    return ~broken(F.concat(F.lit('{"x":['), value, F.lit("]}"))) & ~broken(F.concat(F.lit('{"x":'), value, F.lit("}")))


def latest_wage_per_series(wages: DataFrame) -> DataFrame:
    """The wage of each series from its latest response (then highest response id)."""
    return wages.groupBy("series_id").agg(
        F.max_by(F.struct("wage"), F.struct("requested_at", "response_id"))["wage"].alias("wage"))
