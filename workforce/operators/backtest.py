"""Attrition prediction put to the test on a past day, with what was known then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.dates import DEFAULT_AS_OF
from workforce.operators.attrition import LABEL, attrition_features, fit_preprocessing
from workforce.operators.boosting import BoostedParams
from workforce.operators.models import BOOSTED, fit_bundle
from workforce.session import checkpoint_root


def year_before(day: dt.date) -> dt.date:
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def known_on(employees: DataFrame, day: dt.date, until: dt.date) -> DataFrame:
    """Model features of everyone employed on a day, labelled by whether they left after it and by `until`.

    Age and tenure end on that day, and department means cover the people of
    that day, so nothing that happened later shows in the features.
    """
    there = employees.filter((F.col("hiredate") <= F.lit(day)) & (F.col("termdate").isNull() | (F.col("termdate") > F.lit(day))))
    left = there.select("employee_id", F.coalesce(F.col("termdate") <= F.lit(until), F.lit(False)).cast("int").alias(LABEL))
    features = attrition_features(there.withColumn("termdate", F.lit(None).cast("date")), as_of=day).drop(LABEL)
    return features.join(left, "employee_id")


def attrition_backtest(employees: DataFrame, as_of: dt.date = DEFAULT_AS_OF, boosted: BoostedParams | None = None) -> DataFrame:
    """Who was expected to leave within the year before `as_of`, and who did.

    The model learns from the year before that: who was employed at its start
    and left during it.  Returns one row per person employed a year before
    `as_of`: employee_id, left_within_year and leave_probability.  Departures
    after the prediction day change the labels only.
    """
    day = year_before(as_of)
    checkpoint_root(employees.sparkSession)
    past = known_on(employees, year_before(day), day).checkpoint()
    model = fit_bundle(BOOSTED, past, fit_preprocessing(past), None, boosted, None)
    return model.transform(known_on(employees, day, as_of)).select(
        "employee_id", F.col(LABEL).alias("left_within_year"), F.col("probability").alias("leave_probability"))
