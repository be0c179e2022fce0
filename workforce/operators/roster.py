"""The live employee view and the headcount figures built on it.

The live view gives every employee a status, HQ/branch location, whole-year
age and tenure, the stored attrition risk and the market position against
the stored salary benchmarks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.dates import as_of_lit, whole_years
from workforce.functions.numeric import round_even, round_half_up
from workforce.functions.text import full_name
from workforce.operators.ranking import top_n
from workforce.sources.tables import EMPLOYEE_COLUMNS

HQ_STATE = "New York"
NO_RISK_LABEL = "N/A"


def employment_status(termdate):
    return F.when(termdate.isNull(), F.lit("Active")).otherwise(F.lit("Terminated"))


def location_bucket(state, hq_state: str = HQ_STATE):
    """HQ for the exact HQ state, Branch otherwise (null included)."""
    return F.when(state == F.lit(hq_state), F.lit("HQ")).otherwise(F.lit("Branch"))


def state_benchmark_matches(employees: DataFrame, stored_benchmarks: DataFrame) -> DataFrame:
    """Every (employee, stored benchmark) pair of equal lower-cased title whose
    benchmark state is the employee's or null; unmatched employees once.

    The stored benchmark table is a small lookup joined on the title key, with
    the state test as a residual condition.
    """
    emp = employees.select("employee_id", F.lower("job_title").alias("_key"), F.col("state").alias("_state"))
    bench = stored_benchmarks.select(
        F.lower("job_title").alias("_bkey"), F.col("id").alias("benchmark_id"),
        F.col("state").alias("benchmark_state"), "benchmark_mid", "as_of_date")
    cond = (F.col("_key") == F.col("_bkey")) & (
        F.col("benchmark_state").isNull() | (F.col("benchmark_state") == F.col("_state")))
    return emp.join(bench, cond, "left").select(
        "employee_id", "benchmark_id", "benchmark_state", "benchmark_mid", "as_of_date")


def _best_stored_benchmarks(stored_benchmarks: DataFrame):
    """Per title key: the best national row, and per (title key, state) the best state row.

    Later dates win, then higher ids.  Splitting state and national rows turns
    the employee join into two equi-joins with one row per key.
    """
    b = stored_benchmarks.where(F.col("job_title").isNotNull()).withColumn("_key", F.lower("job_title"))
    order = F.struct("as_of_date", "id")
    national = (b.where(F.col("state").isNull()).groupBy("_key")
                .agg(F.max_by(F.struct("benchmark_mid"), order)["benchmark_mid"].alias("_national_mid")))
    by_state = (b.where(F.col("state").isNotNull()).groupBy("_key", F.col("state").alias("_state"))
                .agg(F.max_by(F.struct("benchmark_mid"), order)["benchmark_mid"].alias("_state_mid"),
                     F.lit(True).alias("_has_state")))
    return national, by_state


def live_view(employees: DataFrame, risk: DataFrame, stored_benchmarks: DataFrame,
              as_of: dt.date | str | None = None, hq_state: str = HQ_STATE) -> DataFrame:
    """One row per employee with status, location, age, tenure, risk and market mid.

    The gap is computed on exact decimals and rounded half away from zero.
    """
    as_of_c = as_of_lit(as_of)
    national, by_state = _best_stored_benchmarks(stored_benchmarks)
    emp = employees.select(*EMPLOYEE_COLUMNS).withColumn("_key", F.lower("job_title"))
    r = risk.select("employee_id", "risk_score", "risk_label", "top_factor_1", "top_factor_2", "top_factor_3")
    joined = (emp.join(r, "employee_id", "left")
              .join(by_state, (emp["_key"] == by_state["_key"]) & (emp["state"] == by_state["_state"]), "left")
              .drop(by_state["_key"])
              .join(national, "_key", "left"))
    mid = F.when(F.col("_has_state").isNotNull(), F.col("_state_mid")).otherwise(F.col("_national_mid"))
    salary = F.col("salary")
    gap = F.when(salary.isNotNull() & mid.isNotNull() & (mid != 0),
                 round_half_up((salary - mid) / mid * F.lit(100), 1))
    return joined.select(
        *EMPLOYEE_COLUMNS[:3],
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        *EMPLOYEE_COLUMNS[3:],
        employment_status(F.col("termdate")).alias("status"),
        location_bucket(F.col("state"), hq_state).alias("location"),
        whole_years(F.col("birthdate"), as_of_c).alias("age"),
        whole_years(F.col("hiredate"), F.coalesce(F.col("termdate"), as_of_c)).alias("length_of_hire"),
        F.coalesce(F.col("risk_score"), F.lit(0).cast("decimal(5,4)")).alias("attrition_risk_score"),
        F.coalesce(F.col("risk_label"), F.lit(NO_RISK_LABEL)).alias("attrition_risk_label"),
        "top_factor_1", "top_factor_2", "top_factor_3",
        mid.cast("decimal(12,2)").alias("market_salary_mid"),
        gap.alias("salary_vs_market_pct"))


def headcount_kpis(view: DataFrame) -> DataFrame:
    """Total, active, terminated and active share (percent, 1 decimal)."""
    agg = view.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.lower(F.col("status")) == "active").alias("active"))
    pct = F.when(F.col("total") > 0, round_even(F.col("active") * F.lit(100.0) / F.col("total"), 1)).otherwise(
        F.lit(0.0))
    return agg.select("total", "active", (F.col("total") - F.col("active")).alias("terminated"),
                      pct.alias("active_pct"))


def gender_counts(employees: DataFrame) -> DataFrame:
    counts = employees.where(F.col("gender").isNotNull()).groupBy("gender").agg(
        F.count(F.lit(1)).alias("employees"))
    # One row per gender value: a small set, ranked after aggregation.
    w = Window.orderBy(F.col("employees").desc(), F.col("gender").asc())
    return counts.select("gender", "employees", F.row_number().over(w).cast("int").alias("rank"))


def top_departments(employees: DataFrame, n: int = 8) -> DataFrame:
    counts = employees.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"))
    top = top_n(counts, n, [F.col("employees").desc(), F.col("department").asc()])
    return top.select(F.col("rank").cast("int"), "department", "employees")
