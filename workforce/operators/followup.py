"""Lists and figures that people managers follow up: reviews due, pay gaps, leavers to win back, headcount."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.dates import DEFAULT_AS_OF, as_of_lit
from workforce.functions.text import full_name, strip_ws, title_key
from workforce.operators.quantiles import exact_quantiles
from workforce.operators.ranking import global_rank


def overdue_reviews(employees: DataFrame, reviews: DataFrame, cycles: DataFrame,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active employees whose next review was due before ``as_of``.

    The review cycle sets the months between reviews (a year unless quarterly
    or half-yearly); someone never reviewed is due that long after hiring.
    """
    latest = reviews.groupBy("employee_id").agg(F.max("review_date").alias("latest_review_date"))
    cycle = F.lower(strip_ws(F.col("review_cycle")))
    months = F.when(cycle == "quarterly", 3).when(cycle == "half-yearly", 6).otherwise(12)
    due = F.add_months(F.coalesce("latest_review_date", "hiredate"), F.col("cycle_months"))
    return (employees.where(F.col("termdate").isNull())
            .join(latest, "employee_id", "left").join(cycles.select("employee_id", "review_cycle"), "employee_id", "left")
            .withColumn("cycle_months", months).withColumn("due_date", due).where(F.col("due_date") < as_of_lit(as_of))
            .select("employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "department", "job_title",
                    "latest_review_date", "cycle_months", "due_date", F.datediff(as_of_lit(as_of), "due_date").alias("days_overdue")))


def pay_equity_by_gender(employees: DataFrame, min_count: int = 3) -> DataFrame:
    """Median salary per job title and gender, and its gap to the men's median in percent.

    Genders with fewer than ``min_count`` salaries in a title are left out, as
    are titles that then lack men or anyone else.
    """
    paid = employees.where("salary is not null and gender is not null and job_title is not null").select(
        F.struct(title_key(F.col("job_title")).alias("job_title"), "gender").alias("team"), "salary")
    medians = (exact_quantiles(paid, "team", "salary", [0.5], ["median_salary"], decimals=3)
               .where(F.col("n") >= min_count).select("team.*", F.col("n").alias("employees"), "median_salary"))
    men = (medians.groupBy("job_title").agg(F.max(F.when(F.col("gender") == "Male", F.col("median_salary"))).alias("men"),
                                            F.count_if(F.col("gender") != "Male").alias("others"))
           .where("men is not null and others > 0"))
    gap = F.when(F.col("men") != 0, (F.col("median_salary") - F.col("men")) / F.col("men") * 100)
    return medians.join(men, "job_title").select("job_title", "gender", "employees", "median_salary", gap.alias("gap_pct"))


def retention_priorities(employees: DataFrame, risk: DataFrame, summary: DataFrame, comparison: DataFrame) -> DataFrame:
    """Active strong performers at risk of leaving and paid below market, with the raise that closes the gap."""
    found = (employees.where(F.col("termdate").isNull())
             .select("employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "department", "job_title", "salary")
             .join(risk.where(F.col("risk_label").isin("High", "Medium")).select("employee_id", "risk_score"), "employee_id")
             .join(summary.where(F.col("latest_score") >= 4).select("employee_id", "latest_score"), "employee_id")
             .join(comparison.where(F.col("salary_band") == "Below Market")
                   .select("employee_id", F.col("benchmark_mid").cast("double").alias("benchmark_mid")), "employee_id"))
    ranked = global_rank(found, [F.col("risk_score").desc(), F.col("employee_id").asc()])
    return ranked.select("rank", "employee_id", "full_name", "department", "job_title", "risk_score", "latest_score", "salary",
                         "benchmark_mid", (F.col("benchmark_mid") - F.col("salary").cast("double")).alias("raise_to_market"))


def headcount_history(employees: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Hires, leavers and headcount at month's end, for every department and full month since the first hire.

    Employees are added up per month first, so the running totals only pass
    over one row per department and month.
    """
    valid = employees.where("termdate is null or termdate >= hiredate")
    month = lambda c: F.trunc(c, "month")
    moves = (valid.select("department", F.explode(F.array(
                F.struct(month("hiredate").alias("month"), F.lit(1).alias("hired"), F.lit(0).alias("left")),
                F.struct(month("termdate").alias("month"), F.lit(0).alias("hired"), F.lit(1).alias("left")))).alias("move"))
             .select("department", "move.*").where("month is not null"))
    last = F.add_months(F.trunc(as_of_lit(as_of), "month"), -1)
    start = valid.agg(F.min(month("hiredate"))).first()[0]
    first = F.lit(start).cast("date")
    calendar = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    grid = valid.select("department").distinct().select(
        "department", F.explode(calendar).alias("month"), F.lit(0).alias("hired"), F.lit(0).alias("left"))
    monthly = (moves.where(F.col("month") <= last).unionByName(grid).groupBy("month", "department")
               .agg(F.sum("hired").alias("hires"), F.sum("left").alias("leavers")))
    so_far = Window.partitionBy("department").orderBy("month")
    return monthly.withColumn("headcount", F.sum(F.col("hires") - F.col("leavers")).over(so_far)).select(
        "month", "department", "hires", "leavers", "headcount")


def service_days(employees: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Employees per department and days of service up to ``as_of``, and how many of them left after that long."""
    left = F.coalesce(F.col("termdate") <= as_of_lit(as_of), F.lit(False))
    served = F.datediff(F.when(left, F.col("termdate")).otherwise(as_of_lit(as_of)), "hiredate")
    return (employees.select("department", served.alias("days"), left.alias("left")).where("department is not null and days >= 0")
            .groupBy("department", "days").agg(F.count("*").alias("n"), F.count_if("left").alias("leavers")))


def retention_curve(employees: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of hires still employed after each full year of service, per department (Kaplan-Meier estimate).

    Current staff count until ``as_of`` and then drop out of the estimate.
    Employees are added up per day of service first, so later steps only pass
    over one row per department and day.  Rows without a department or with a
    negative service are left out.
    """
    days = service_days(employees, as_of)
    longest_first = Window.partitionBy("department").orderBy(F.desc("days"))
    curve = days.withColumn("staying", F.sum("n").over(longest_first)).withColumn("longest", F.max("days").over(longest_first))
    so_far = F.product(1 - F.col("leavers") / F.col("staying")).over(Window.partitionBy("department").orderBy("days"))
    limit = F.col("years") * 365.25
    return (curve.withColumn("so_far", so_far).where("longest >= 365.25")
            .withColumn("years", F.explode(F.sequence(F.lit(1), F.floor(F.col("longest") / 365.25).cast("int"))))
            .groupBy("department", "years")
            .agg(F.sum(F.when(F.col("days") >= limit, F.col("n"))).alias("at_risk"),
                 F.coalesce(F.min(F.when(F.col("days") <= limit, F.col("so_far"))), F.lit(1.0)).alias("retained")))
