"""Salary benchmarks per job title and each employee's position against them.

Benchmarks come from the first source that applies to a title: a positive
market wage (low/mid/high = 0.70/1/1.40 times it), a static pay band, or the
title's own salary quartiles.  The comparison joins employees to one
benchmark per normalised title and bands the percentage gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.dates import as_of_lit
from workforce.functions.labels import SALARY_BANDS, salary_band
from workforce.functions.numeric import round_even
from workforce.functions.text import dollars, signed_percent, title_key
from workforce.operators.joins import join_lookup
from workforce.operators.quantiles import exact_quantiles
from workforce.operators.ranking import global_rank, top_n
from workforce.sources.wages import flatten_wages, latest_wage_per_series

MARKET_SOURCE = "BLS OES"
STATIC_SOURCE = "static"
QUARTILE_SOURCE = "internal_quartiles"
# Preference among sources when several titles share one normalised key.
SOURCE_ORDER = (MARKET_SOURCE, STATIC_SOURCE, QUARTILE_SOURCE)
# Market wage multipliers for the low, mid and high benchmark.
MARKET_LOW, MARKET_HIGH = 0.70, 1.40
MIN_QUARTILE_SALARIES = 3
QUARTILES = (0.25, 0.5, 0.75)


def title_quartiles(employees: DataFrame) -> DataFrame:
    """Exact 25/50/75th salary percentiles per exact title (>= 3 salaries).

    Linear interpolation at position q * (n - 1); rounded half to even.
    :func:`exact_quantiles` never gathers one title's salaries in one task,
    so a title holding a third of all staff is spread like any other.
    """
    q = exact_quantiles(employees.where(F.col("job_title").isNotNull()), "job_title", "salary",
                        list(QUARTILES), ["_q1", "_q2", "_q3"], decimals=4)  # quarters of a cent
    return q.where(F.col("n") >= MIN_QUARTILE_SALARIES).select(
        "job_title", F.col("n").alias("salary_count"),
        *[round_even(F.col(c)).alias(n) for c, n in zip(("_q1", "_q2", "_q3"), ("p25", "p50", "p75"))])


def title_quartiles_approx(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per title with bounded memory per title.

    ``percentile_approx`` returns actual salaries whose rank error is at most
    n / accuracy, i.e. 0.01% of a title's salaries at the default.
    """
    return (employees.where(F.col("job_title").isNotNull() & F.col("salary").isNotNull())
            .groupBy("job_title")
            .agg(F.count("salary").alias("salary_count"),
                 F.percentile_approx(F.col("salary").cast("double"), list(QUARTILES), accuracy).alias("_p"))
            .where(F.col("salary_count") >= MIN_QUARTILE_SALARIES)
            .select("job_title", "salary_count",
                    *[F.col("_p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]))


def build_benchmarks(employees: DataFrame, wage_series: DataFrame, pay_bands: DataFrame,
                     wage_responses: DataFrame | None, use_market: bool = True,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """One benchmark row per distinct non-null job title of the employees.

    The title list comes from one aggregation over employees, the quartiles
    from :func:`exact_quantiles`; the three lookups are small and join by
    exact title.
    """
    titled = employees.where(F.col("job_title").isNotNull())
    titles = titled.groupBy("job_title").agg(F.count("salary").alias("n"))
    quarts = exact_quantiles(titled, "job_title", "salary", list(QUARTILES), ["_q1", "_q2", "_q3"], decimals=4).drop("n")
    out = titles.join(quarts, "job_title", "left")
    if use_market and wage_responses is not None:
        wages = latest_wage_per_series(flatten_wages(wage_responses))
        market = (wage_series.select("job_title", "series_id")
                  .join(wages, "series_id", "inner")
                  .where(F.col("wage") > 0)
                  .select("job_title", F.col("wage").alias("_wage")))
        out = out.join(market, "job_title", "left")
    else:
        out = out.withColumn("_wage", F.lit(None).cast("double"))
    bands = pay_bands.select("job_title", "band_low", "band_mid", "band_high", F.lit(True).alias("_in_bands"))
    out = out.join(bands, "job_title", "left")

    wage = F.col("_wage")
    market_row = F.struct(round_even(wage * F.lit(MARKET_LOW)).alias("low"), round_even(wage).alias("mid"),
                          round_even(wage * F.lit(MARKET_HIGH)).alias("high"), F.lit(MARKET_SOURCE).alias("source"))
    static_row = F.struct(F.col("band_low").cast("double").alias("low"), F.col("band_mid").cast("double").alias("mid"),
                          F.col("band_high").cast("double").alias("high"), F.lit(STATIC_SOURCE).alias("source"))
    quart_row = F.struct(*[round_even(F.col(c)).alias(n) for c, n in zip(("_q1", "_q2", "_q3"), ("low", "mid", "high"))],
                         F.lit(QUARTILE_SOURCE).alias("source"))
    chosen = (F.when(wage.isNotNull(), market_row)
              .when(F.col("_in_bands").isNotNull(), static_row)
              .when(F.col("n") >= MIN_QUARTILE_SALARIES, quart_row))
    return (out.withColumn("_b", chosen).where(F.col("_b").isNotNull())
            .select("job_title",
                    F.col("_b.low").alias("benchmark_low"), F.col("_b.mid").alias("benchmark_mid"),
                    F.col("_b.high").alias("benchmark_high"), F.col("_b.source").alias("source"),
                    as_of_lit(as_of).alias("as_of_date")))


def benchmarks_by_title_key(benchmarks: DataFrame) -> DataFrame:
    """One benchmark per normalised title: best source first, then smallest title."""
    rank = F.coalesce(*[F.when(F.col("source") == s, F.lit(i)) for i, s in enumerate(SOURCE_ORDER)],
                      F.lit(len(SOURCE_ORDER)))
    return (benchmarks.where(F.col("job_title").isNotNull())
            .withColumn("_key", title_key(F.col("job_title")))
            .groupBy("_key")
            .agg(F.min_by(F.struct("benchmark_low", "benchmark_mid", "benchmark_high", "source"),
                          F.struct(rank, F.col("job_title"))).alias("_b")))


def gap_pct(salary, mid):
    """(salary - mid) / mid * 100 in double precision, rounded to 1 decimal."""
    s = salary.cast("double")
    m = mid.cast("double")
    return F.when(s.isNotNull() & m.isNotNull() & (m != 0), round_even((s - m) / m * F.lit(100.0), 1))


def compare_salaries(employees: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each employee beside the benchmark of the normalised title, gap and band.

    The benchmark side has one row per title key, so the join keeps one row
    per employee; Spark broadcasts it once its measured size is small.
    """
    bench = benchmarks_by_title_key(benchmarks)
    emp = employees.select("employee_id", "first_name", "last_name", "department", "job_title",
                           "state", "city", "salary").withColumn("_key", title_key(F.col("job_title")))
    joined = join_lookup(emp, bench, "_key", "left")
    gap = gap_pct(F.col("salary"), F.col("_b.benchmark_mid"))
    return joined.select(
        "employee_id", "first_name", "last_name", "department", "job_title", "state", "city", "salary",
        F.col("_b.benchmark_low").alias("benchmark_low"), F.col("_b.benchmark_mid").alias("benchmark_mid"),
        F.col("_b.benchmark_high").alias("benchmark_high"), gap.alias("salary_vs_market_pct"),
        salary_band(gap).alias("salary_band"), F.col("_b.source").alias("source"))


def band_counts(comparison: DataFrame) -> DataFrame:
    """Employees per salary band, all four bands listed."""
    counts = comparison.agg(*[F.count_if(F.col("salary_band") == b).alias(f"_{i}")
                              for i, b in enumerate(SALARY_BANDS)])
    stack = ", ".join(f"'{b}', _{i}" for i, b in enumerate(SALARY_BANDS))
    return counts.selectExpr(f"stack({len(SALARY_BANDS)}, {stack}) as (salary_band, employees)")


def _tenths(gap) -> Column:
    """A one-decimal gap as an exact whole number of tenths."""
    return F.rint(gap * F.lit(10.0)).cast("bigint")


def _mean_of_tenths(gap) -> Column:
    """Mean of one-decimal values from an exact integer sum (independent of row order)."""
    return F.sum(_tenths(gap)).cast("double") / (F.count(gap) * F.lit(10.0))


def mean_market_gap(comparison: DataFrame) -> DataFrame:
    gap = F.col("salary_vs_market_pct")
    return comparison.agg(_mean_of_tenths(gap).alias("mean_gap_pct"), F.count(gap).alias("employees_with_gap"))


def role_vs_market(comparison: DataFrame) -> DataFrame:
    return (comparison.where(F.col("job_title").isNotNull())
            .groupBy("job_title")
            .agg(F.count(F.lit(1)).alias("employees"),
                 (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary"),
                 F.avg("benchmark_mid").alias("avg_benchmark_mid")))


def department_band_matrix(comparison: DataFrame) -> DataFrame:
    """Department x band headcounts; one aggregation, no pivot discovery job."""
    names = ("below_market", "at_market", "above_market", "unknown")
    return (comparison.where(F.col("department").isNotNull())
            .groupBy("department")
            .agg(*[F.count_if(F.col("salary_band") == b).alias(n) for b, n in zip(SALARY_BANDS, names)]))


def gap_by_role(comparison: DataFrame, n: int = 10) -> DataFrame:
    """Titles with the lowest mean rounded gap."""
    gap = F.col("salary_vs_market_pct")
    means = (comparison.where(F.col("job_title").isNotNull() & gap.isNotNull())
             .groupBy("job_title").agg(_mean_of_tenths(gap).alias("_mean")))
    top = top_n(means, n, [F.col("_mean").asc(), F.col("job_title").asc()])
    return top.select(F.col("rank").cast("int"), "job_title", round_even(F.col("_mean"), 1).alias("avg_gap_pct"))


def most_below_market(comparison: DataFrame, n: int = 20) -> DataFrame:
    top = top_n(comparison, n, [F.col("salary_vs_market_pct").asc_nulls_last(), F.col("employee_id").asc()])
    return top.select(F.col("rank").cast("int"), "employee_id", "first_name", "last_name", "job_title",
                      "salary", "benchmark_mid", "salary_vs_market_pct", "salary_band")


RANGE_POSITIONS = ("Below Range", "Within Range", "Above Range", "Unknown")


def salary_range_position(comparison: DataFrame) -> DataFrame:
    """Where each salary sits against the benchmark's low-high range.

    Below the low, within [low, high], above the high; Unknown without a
    salary or without both ends of the range.  ``range_pct`` is the position
    inside the range in percent (0 at low, 100 at high), 1 decimal.
    """
    s = F.col("salary").cast("double")
    lo, hi = F.col("benchmark_low"), F.col("benchmark_high")
    known = s.isNotNull() & lo.isNotNull() & hi.isNotNull()
    position = (F.when(~known, F.lit(RANGE_POSITIONS[3])).when(s < lo, F.lit(RANGE_POSITIONS[0]))
                .when(s > hi, F.lit(RANGE_POSITIONS[2])).otherwise(F.lit(RANGE_POSITIONS[1])))
    pct = F.when(known & (hi > lo), round_even((s - lo) / (hi - lo) * F.lit(100.0), 1))
    return comparison.select("employee_id", "job_title", "salary", "benchmark_low", "benchmark_high",
                             position.alias("range_position"), pct.alias("range_pct"))


def display_columns(comparison: DataFrame) -> DataFrame:
    return comparison.select(
        "employee_id",
        dollars(F.col("salary")).alias("salary_display"),
        dollars(F.col("benchmark_mid")).alias("market_mid_display"),
        signed_percent(F.col("salary_vs_market_pct")).alias("gap_display"))


def benchmark_rows_for_store(benchmarks: DataFrame, stored: DataFrame) -> DataFrame:
    """Built benchmarks as national rows of the stored benchmark table.

    New ids continue after the largest stored id, in title order.
    """
    max_id = stored.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    ranked = global_rank(benchmarks, [F.col("job_title")], rank_col="id")
    return ranked.select(
        (max_id + F.col("id")).cast("bigint").alias("id"),
        "job_title", F.lit(None).cast("string").alias("state"),
        *[F.col(c).cast("decimal(12,2)").alias(c) for c in ("benchmark_low", "benchmark_mid", "benchmark_high")],
        "source", "as_of_date")
