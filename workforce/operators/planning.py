"""Plans made from the employee table: expected leavers, raises within a budget, data fit for publication, feature drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.dates import DEFAULT_AS_OF, as_of_lit
from workforce.operators.attrition import (CATEGORICAL_FEATURES, FEATURES, LABEL, MISSING_CATEGORY, NUMERIC_FEATURES,
                                           attrition_features)
from workforce.operators.backtest import known_on, year_before
from workforce.operators.followup import service_days
from workforce.session import checkpoint_root

HIDDEN = "*"
# What a public row loses, in this order, until enough people share the rest.
HIDING_ORDER = ("state", "age_group", "gender", "department")


def expected_leavers(employees: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """How many of today's staff will have left each department by the same day of each coming month.

    Someone who has given notice leaves on that day.  Anyone else leaves as
    people of the department did after as many days of service.  Staff are
    added up per department and day of service first, so later steps only pass
    over one row per department, day and month.
    """
    today = as_of_lit(as_of)
    longest_first = Window.partitionBy("department").orderBy(F.desc("days"))
    # A day after which everyone left has no logarithm; such days are counted instead.
    stay = 1 - F.col("leavers") / F.col("staying")
    past = (service_days(employees, as_of).withColumn("staying", F.sum("n").over(longest_first))
            .select("department", "days", F.when(stay > 0, F.log(stay)).otherwise(0.0).alias("log_stay"), (stay <= 0).cast("int").alias("ends")))
    staff = employees.where((F.col("hiredate") <= today) & (F.col("termdate").isNull() | (F.col("termdate") > today)) & F.col("department").isNotNull())
    served = (staff.groupBy("department", F.datediff(today, "hiredate").alias("served"), "termdate").agg(F.count("*").alias("staff"))
              .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months)))).withColumn("by_date", F.add_months(today, F.col("month"))))
    points = served.where("termdate is null").withColumn("days", F.col("served") + F.datediff("by_date", today))
    # The default frame takes in equal days, so each point sees all departures up to its own day.
    so_far = Window.partitionBy("department").orderBy("days")
    curve = (points.unionByName(past, allowMissingColumns=True)
             .withColumn("log_stay", F.sum("log_stay").over(so_far)).withColumn("ends", F.sum("ends").over(so_far)).where("staff is not null"))
    people = Window.partitionBy("department", "served").orderBy("month")
    passed = F.coalesce(F.col("ends") - F.first("ends").over(people), F.lit(0)) > 0
    stays = F.when(passed, 0.0).otherwise(F.exp(F.coalesce(F.col("log_stay") - F.first("log_stay").over(people), F.lit(0.0))))
    chances = curve.select("department", "by_date", "month", "staff", (1 - stays).alias("leaving"))
    notice = served.where("termdate is not null").select("department", "by_date", "month", "staff", (F.col("termdate") <= F.col("by_date")).cast("double").alias("leaving"))
    return (chances.unionByName(notice).where("month > 0").groupBy("department", "by_date")
            .agg(F.sum("staff").alias("headcount"), F.sum(F.col("staff") * F.col("leaving")).alias("expected_leavers")))


def raise_plan(employees: DataFrame, comparison: DataFrame, budget_share: float = 0.01) -> DataFrame:
    """Raises that lift everyone furthest below the market to one common share of their benchmark.

    The budget is `budget_share` of all salaries.  The common share is found by
    Newton's method: what a share costs is a convex sum of straight lines, so
    the steps come down to the exact answer and end there, with one
    aggregation each.
    """
    checkpoint_root(employees.sparkSession)
    paid = (comparison.join(employees.where("termdate is null").select("employee_id"), "employee_id", "left_semi")
            .select("employee_id", "department", "job_title", "salary", F.col("benchmark_mid").cast("double").alias("benchmark_mid"))
            .where("salary > 0 and benchmark_mid > 0").checkpoint())
    sums = (F.count("*"), F.sum("salary").cast("double"), F.sum(F.col("benchmark_mid").cast("decimal(18,4)")).cast("double"))
    below, salaries, mids = paid.agg(*sums).first()
    ratio, budget = None, budget_share * (salaries or 0.0)
    while below:
        ratio = (budget + salaries) / mids
        fewer, salaries, mids = paid.where(F.col("salary").cast("double") < F.lit(ratio) * F.col("benchmark_mid")).agg(*sums).first()
        if fewer >= below or not fewer:
            break
        below = fewer
    target = F.lit(ratio).cast("double")
    return paid.select("*", target.alias("target_ratio"), F.greatest(F.col("salary").cast("double"), target * F.col("benchmark_mid")).alias("new_salary"))


def public_extract(employees: DataFrame, comparison: DataFrame, k: int = 5, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Employees without names or ids, with at least `k` behind every combination of personal attributes.

    Rare combinations lose their state, then age group, gender and department,
    shown as '*'; who is still among fewer than `k` is withheld.  What to hide
    is decided on one row per combination, not on employees.
    """
    kept = ("department", "state", "gender", "age_group")
    people = attrition_features(employees, as_of=as_of).select("employee_id", *kept, LABEL).join(comparison.select("employee_id", "salary_band"), "employee_id")
    level = F.when(F.col("n") >= k, 0)
    groups = people.groupBy(*kept).agg(F.count("*").alias("n")).withColumn("level", level)
    for hidden in range(1, len(HIDING_ORDER) + 1):
        left = [c for c in kept if c not in HIDING_ORDER[:hidden]]
        alike = Window.partitionBy(F.col("level").isNull(), *left)
        groups = groups.withColumn("level", F.coalesce("level", F.when(F.sum("n").over(alike) >= k, hidden)))
    shown = groups.where("level is not null").select(*(F.col(c).alias(f"_{c}") for c in kept), "level")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in kept]
    value = lambda c: F.when(F.col("level") > HIDING_ORDER.index(c), F.lit(HIDDEN)).otherwise(F.col(c)).alias(c)
    return people.join(shown, same).select(*map(value, kept), LABEL, "salary_band")


def feature_drift(employees: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How far each model feature of the staff has moved within the year before `as_of`, from 0 to 1.

    For text features, drift is the share of staff who would have to change
    their value; for numbers, the largest gap between the two distributions
    (Kolmogorov-Smirnov).  Employees are added up per feature and value first.
    Running totals of numbers are formed inside value ranges and over the ranges, so
    no task holds all values of a feature.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [F.struct(F.lit(c).alias("feature"), (F.col(c) if c in CATEGORICAL_FEATURES else text).alias("text"),
                      (F.col(c).cast("double") if c in NUMERIC_FEATURES else number).alias("number")) for c in FEATURES]
    group = lambda day, now: known_on(employees, day, day).select(F.explode(F.array(*cells)).alias("cell"), F.lit(now).alias("now"))
    values = (group(year_before(as_of), 0).unionByName(group(as_of, 1)).groupBy("cell")
              .agg(F.sum(1 - F.col("now")).alias("before"), F.sum("now").alias("now")).select("cell.*", "before", "now"))
    checkpoint_root(employees.sparkSession)
    values = values.withColumn("missing", F.col("text").isNull() & F.col("number").isNull()).checkpoint()
    share = lambda c, where=F.lit(True): F.try_divide(F.sum(F.when(where, F.col(c)).otherwise(0)), F.sum(c))
    missing = values.groupBy("feature").agg(share("before", F.col("missing")).alias("missing_before"), share("now", F.col("missing")).alias("missing_now"))

    named = F.col("feature").isin(*CATEGORICAL_FEATURES)
    texts = values.where(named).groupBy("feature", F.coalesce("text", F.lit(MISSING_CATEGORY)).alias("text")).agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    numbers = values.where(~named & ~F.col("missing")).withColumn("range", F.floor(F.col("number") / 100))
    totals = lambda df: df.groupBy("feature").agg(F.sum("before").alias("all_before"), F.sum("now").alias("all_now"))
    gap = F.abs(F.try_divide("before", "all_before") - F.try_divide("now", "all_now"))
    moved = texts.join(totals(texts), "feature").groupBy("feature").agg((F.sum(gap) / 2).alias("drift"))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("feature", "range").orderBy("number")
    ranges = (numbers.groupBy("feature", "range").agg(F.sum("before").alias("b"), F.sum("now").alias("n"))
              .select("feature", "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("b", "n"))))
    running = (numbers.withColumn("before", F.sum("before").over(inside)).withColumn("now", F.sum("now").over(inside)).join(ranges, ["feature", "range"])
               .withColumn("before", F.col("before") + F.col("b")).withColumn("now", F.col("now") + F.col("n")))
    apart = running.join(totals(numbers), "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
    return missing.join(moved.unionByName(apart), "feature", "left").select("feature", "drift", "missing_before", "missing_now")
