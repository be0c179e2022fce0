"""Plans and dated records against rows worked out by hand; all people and amounts are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from builders import employees
from workforce import jobs
from workforce.operators import attrition, backtest, planning
from workforce.operators.history import employee_history

D = dt.date
TODAY = D(2026, 4, 4)


def test_expected_leavers(spark):
    def person(i, days, left=None, **more):
        return dict(employee_id=str(i), hiredate=TODAY - dt.timedelta(days), termdate=left, **more)

    # Of the four who served 40 days or more, one left after 40; the longest-serving left after 400.
    emp = employees(spark, [person(1, 40, TODAY), person(2, 50), person(3, 20), person(4, 400, TODAY), person(5, 10, D(2026, 6, 1)), person(6, -5),
                            person(7, 9, department=None), person(8, 5, department="New")])
    found = {(r.department, r.by_date): (r.headcount, round(r.expected_leavers, 9)) for r in planning.expected_leavers(emp).collect()}
    assert len(found) == 24 and found["New", D(2027, 4, 4)] == (1, 0.0)
    # After 30 days, the person with 20 days has passed day 40: one of the three who got there left.
    assert found["Ops", D(2026, 5, 4)] == (3, round(1 / 3, 9)) and found["Ops", D(2026, 6, 4)] == (3, round(1 + 1 / 3, 9))
    # A year on, the person with 50 days has passed day 400, after which everyone left.
    assert found["Ops", D(2027, 4, 4)] == (3, round(2 + 1 / 3, 9))


def test_raises_spend_the_budget_on_the_lowest_paid(spark):
    pay = {"a": (50, 100.0), "b": (90, 100.0), "c": (160, 200.0), "d": (300, 200.0), "left": (10, 100.0), "none": (0, 100.0), "unknown": (70, None)}
    emp = employees(spark, [dict(employee_id=i, termdate=TODAY if i == "left" else None) for i in pay])
    comparison = spark.createDataFrame([(i, "Ops", "Analyst", Decimal(s), m) for i, (s, m) in pay.items()],
                                       "employee_id string, department string, job_title string, salary decimal(12,2), benchmark_mid double")
    found = {r.employee_id: (round(r.target_ratio, 9), round(r.new_salary, 6)) for r in planning.raise_plan(emp, comparison, 0.1).collect()}
    # 60 of 600: a rises by 40 and c by 20 to nine tenths, which b has already.
    assert found == {"a": (0.9, 90.0), "b": (0.9, 90.0), "c": (0.9, 180.0), "d": (0.9, 300.0)}
    assert planning.raise_plan(emp, comparison.where("salary = 0")).collect() == []


def test_public_rows_never_single_anyone_out(spark, small_dir):
    everyone = jobs.public_extract(spark, small_dir).collect()
    groups = Counter(tuple(r)[:4] for r in everyone)
    assert min(groups.values()) >= 5 and any("*" in g for g in groups)
    assert 0 <= spark.read.parquet(f"{small_dir}/employees.parquet").count() - len(everyone) < 5


def test_feature_drift_matches_plain_distributions(spark, small_dir):
    emp = spark.read.parquet(f"{small_dir}/employees.parquet")
    before, now = (backtest.known_on(emp, day, day).collect() for day in (D(2025, 4, 4), TODAY))
    found = {r.feature: r for r in planning.feature_drift(emp).collect()}
    assert set(found) == set(attrition.FEATURES)
    for name, r in found.items():
        groups = [[row[name] for row in rows] for rows in (before, now)]
        assert [round(x, 9) for x in (r.missing_before, r.missing_now)] == [round(g.count(None) / len(g), 9) for g in groups]
        if name in attrition.CATEGORICAL_FEATURES:
            a, b = (Counter(x or "Unknown" for x in g) for g in groups)
            drift = sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2
        else:
            a, b = ([x for x in g if x is not None] for g in groups)
            drift = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
        assert abs(r.drift - drift) < 1e-9, name
    assert planning.feature_drift(employees(spark, [])).collect() == []


def test_history_keeps_values_that_a_later_extract_lacks(spark):
    at = lambda month: dt.datetime(2026, month, 1)
    row = lambda i, month, city, salary: (i, "Ann", "Lee", "2015-01-01", city, salary, at(month))
    feed = spark.createDataFrame([row(" a", 1, "", "50,000"), row("a", 2, None, "50000"), row("a", 3, "Austin", "n/a"), row("a", 3, "Austin", "n/a"),
                                  row("a", 4, "", "60000"), row("b", 2, "Dallas", None), row(None, 1, "x", "1")],
                                 "employee_id string, first_name string, last_name string, hiredate string, city string, salary string, extracted_at timestamp_ntz")
    found = sorted((r.employee_id, r.valid_from, r.valid_to, r.city, r.salary) for r in employee_history(feed).collect())
    assert found == [("a", at(1), at(3), "", 50000), ("a", at(3), at(4), "Austin", 50000), ("a", at(4), None, "Austin", 60000), ("b", at(2), None, "Dallas", None)]
