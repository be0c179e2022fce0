"""The wide per-employee table and the small tables behind the dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import risk_color, salary_band, trend_arrow

WIDE_FROM_COMPARISON = ("benchmark_low", "benchmark_high", "source", "salary_band")
WIDE_FROM_SUMMARY = ("latest_score", "avg_score", "trend_direction", "trend_slope", "high_performer_streak",
                     "at_risk_flag", "review_count")


def employee_wide(view: DataFrame, comparison: DataFrame, summary: DataFrame) -> DataFrame:
    """Live view + pay comparison + review summary, one row per employee.

    All three sides have one row per employee id, so the joins are shuffle
    joins on the same key and never multiply rows.
    """
    cmp = comparison.select("employee_id", *[F.col(c).alias("benchmark_source" if c == "source" else c)
                                             for c in WIDE_FROM_COMPARISON])
    summ = summary.select("employee_id", *WIDE_FROM_SUMMARY)
    return view.join(cmp, "employee_id", "left").join(summ, "employee_id", "left").select(
        *view.columns, "benchmark_low", "benchmark_high", "benchmark_source", "salary_band", *WIDE_FROM_SUMMARY)


def indicator_columns(wide: DataFrame) -> DataFrame:
    """Risk colour, market band and trend arrow per employee."""
    market = F.when(F.col("salary_band").isNull(), salary_band(F.lit(None))).otherwise(F.col("salary_band"))
    return wide.select("employee_id", risk_color(F.col("attrition_risk_label")).alias("risk_color"),
                       market.alias("market_indicator"), trend_arrow(F.col("trend_direction")).alias("trend_arrow"))


def _long(df: DataFrame, tab: str, mart: str, label_col: str | None, value_cols: list[str],
          rank_col: str | None = None) -> DataFrame:
    """Reshape a small mart to (tab, mart, rank, label, metric, value, text): numbers as value, all else as text."""
    texts = [f.name for f in df.schema if f.dataType.typeName() in ("string", "boolean") and f.name != label_col]
    pairs = ", ".join([f"'{c}', CAST(`{c}` AS DOUBLE), CAST(NULL AS STRING)" for c in value_cols]
                      + [f"'{c}', CAST(NULL AS DOUBLE), CAST(`{c}` AS STRING)" for c in texts])
    label = F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")
    rank = F.col(rank_col).cast("int") if rank_col else F.lit(None).cast("int")
    base = df.select(rank.alias("_rank"), label.alias("_label"), *value_cols, *texts)
    return base.selectExpr("_rank", "_label", f"stack({len(value_cols) + len(texts)}, {pairs}) AS (metric, value, text)").select(
        F.lit(tab).alias("tab"), F.lit(mart).alias("mart"), F.col("_rank").alias("rank"), F.col("_label").alias("label"),
        "metric", "value", "text")


def dashboard_marts(parts: dict[str, DataFrame]) -> DataFrame:
    """All dashboard tables in one long table: (tab, mart, rank, label, metric, value, text)."""
    longs = [
        _long(parts["headcount_kpis"], "overview", "headcount_kpis", None, ["total", "active", "terminated", "active_pct"]),
        _long(parts["gender_counts"], "overview", "gender_counts", "gender", ["employees"], "rank"),
        _long(parts["top_departments"], "overview", "top_departments", "department", ["employees"], "rank"),
        _long(parts["risk_tier_counts"], "risk", "risk_tier_counts", None, ["high", "medium", "low", "scored"]),
        _long(parts["top_risk"], "risk", "top_risk", "employee_id", ["risk_score"], "rank"),
        _long(parts["risk_by_department"], "risk", "risk_by_department", "department", ["avg_risk_score"], "rank"),
        _long(parts["salary_band_counts"], "salary", "salary_band_counts", "salary_band", ["employees"]),
        _long(parts["gap_by_role"], "salary", "gap_by_role", "job_title", ["avg_gap_pct"], "rank"),
        _long(parts["most_below_market"], "salary", "most_below_market", "employee_id",
              ["salary", "benchmark_mid", "salary_vs_market_pct"], "rank"),
        _long(parts["score_by_year"], "performance", "score_by_year", "review_year", ["avg_score", "reviews"]),
        _long(parts["trend_kpis"], "performance", "trend_kpis", None,
              ["improving", "declining", "stable", "at_risk", "top_performers", "employees"]),
        _long(parts["declining_performers"], "performance", "declining_performers", "employee_id",
              ["latest_score", "avg_score", "yoy_delta_latest"], "rank"),
    ]
    return reduce(DataFrame.unionByName, longs)
