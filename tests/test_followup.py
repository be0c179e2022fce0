"""Follow-up lists, headcount history and synchronised tables, against rows worked out by hand.

All people, dates and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from builders import employees, reviews
from workforce import jobs
from workforce.operators import followup, loads
from workforce.sources.versions import read_stored, replace_table

D = dt.date


def test_overdue_reviews(spark):
    emp = employees(spark, [dict(employee_id=i) for i in "abc"] + [dict(employee_id="gone", termdate=D(2020, 1, 1))])
    rev = reviews(spark, [(1, "a", D(2025, 11, 30), "x", 3), (2, "b", D(2025, 11, 30), "x", 3)])
    cycles = spark.createDataFrame([("a", " QUARTERLY"), ("b", None)], "employee_id string, review_cycle string")
    rows = {r.employee_id: r for r in followup.overdue_reviews(emp, rev, cycles).collect()}
    assert set(rows) == {"a", "c"}
    assert (rows["a"].due_date, rows["a"].cycle_months, rows["a"].days_overdue) == (D(2026, 2, 28), 3, 35)
    assert (rows["c"].latest_review_date, rows["c"].due_date) == (None, D(2016, 1, 1))


def test_pay_equity_needs_men_and_others(spark):
    pay = lambda title, gender, *salaries: [dict(job_title=title, gender=gender, salary=Decimal(s)) for s in salaries]
    rows = pay(" Cook", "Male", 100, 200, 300, 400) + pay("cook ", "Female", 100, 200, 300) + pay("Cook", "Other", 1, 2) + pay("Maid", "Male", 1, 2, 3)
    emp = employees(spark, [dict(r, employee_id=str(i)) for i, r in enumerate(rows)])
    found = {tuple(r) for r in followup.pay_equity_by_gender(emp).collect()}
    assert found == {("cook", "Male", 4, 250.0, 0.0), ("cook", "Female", 3, 200.0, -20.0)}


def test_retention_curve(spark):
    def person(i, days, left, **more):
        hired = D(2026, 4, 4) - dt.timedelta(days)
        return dict(employee_id=str(i), hiredate=hired, termdate=D(2026, 4, 4) if left else None, **more)

    emp = employees(spark, [person(1, 100, True), person(2, 100, False), person(3, 366, True), person(4, 800, False), person(5, 800, True),
                            person(6, 900, True, department=None), person(7, -3, False), person(8, 400, False, department="New")])
    found = {(r.department, r.years): (r.at_risk, round(r.retained, 9)) for r in followup.retention_curve(emp).collect()}
    # Five start; one leaves after 100 days, one of the three left after 366, and one of two after 800.
    assert found == {("Ops", 1): (3, 0.8), ("Ops", 2): (2, round(0.8 * 2 / 3, 9)), ("New", 1): (1, 1.0)}


def test_headcount_history(spark):
    emp = employees(spark, [dict(employee_id="1", hiredate=D(2025, 12, 31), termdate=D(2026, 2, 1)), dict(employee_id="2", hiredate=D(2026, 1, 5), department=None),
                            dict(employee_id="3", hiredate=D(2026, 4, 1)), dict(employee_id="4", hiredate=D(2020, 1, 1), termdate=D(2019, 1, 1))])
    found = {(r.month.month, r.department): (r.hires, r.leavers, r.headcount) for r in followup.headcount_history(emp).collect()}
    assert found == {(12, "Ops"): (1, 0, 1), (1, "Ops"): (0, 0, 1), (2, "Ops"): (0, 1, 0), (3, "Ops"): (0, 0, 0),
                     (12, None): (0, 0, 0), (1, None): (1, 0, 1), (2, None): (0, 0, 1), (3, None): (0, 0, 1)}


def test_sync_takes_the_latest_values_and_repeats_without_change(spark, small_dir):
    emp = employees(spark, [dict(employee_id="a", city="Austin"), dict(employee_id="b")])
    at = lambda day: dt.datetime(2026, 1, day)
    feed = spark.createDataFrame([
        (" a", "Ann", "Lee", "2015-01-01", "Dallas", "60,000", at(1)), ("a", "Ann", "Lee", "2015-01-01", "", "unknown", at(2)),
        ("c", "Cy", "Fox", "01/02/2020", None, None, at(1))],
        "employee_id string, first_name string, last_name string, hiredate string, city string, salary string, extracted_at timestamp_ntz")
    once = loads.sync_employees(emp, feed)
    rows = {r.employee_id: r for r in once.collect()}
    assert set(rows) == {"a", "b", "c"} and rows["c"].hiredate == D(2020, 1, 2)
    assert (rows["a"].city, rows["a"].salary) == ("Austin", Decimal("50000.00"))
    assert sorted(loads.sync_employees(once, feed).collect()) == sorted(once.collect())


def test_reconcile_keeps_the_last_submission(spark):
    emp = employees(spark, [dict(employee_id="a")])
    rev = reviews(spark, [(1, "a ", D(2025, 1, 1), "x", 3), (2, "a", D(2025, 1, 1), "y", None), (3, "E0", D(2025, 1, 1), "x", 3)])
    clean, unknown = loads.reconcile_reviews(rev, emp)
    assert [(r.employee_id, r.id, r.performance, r.score, r.submissions) for r in clean.collect()] == [("a", 2, "y", None, 2)]
    assert [r.id for r in unknown.collect()] == [3]


def test_reviews_of_one_unknown_id_stay_where_they_lie(spark):
    emp = employees(spark, [dict(employee_id="a"), dict(employee_id="b")])
    rev = reviews(spark, [(i, e, D(2025, 1, 1), "x", 3) for i, e in enumerate(["a", "E0", "E0", "a ", None, "b", "a"])])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = loads.purge_orphans(rev, emp)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in kept.collect()) == [0, 5, 6] and kept.columns == rev.columns
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reconcile_moves_each_review_once(spark):
    emp = employees(spark, [dict(employee_id="a")])
    rev = reviews(spark, [(i, e, D(2025, 1, 1), "x", 3) for i, e in enumerate(["a", " a", "E0", None])])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean, unknown = loads.reconcile_reviews(rev, emp)
        moves = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (clean, unknown)]
        assert moves == [1, 0]
        assert [(r.id, r.submissions) for r in clean.collect()] == [(1, 2)] and sorted(r.id for r in unknown.collect()) == [2, 3]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_audit_holds_a_bounded_number_of_keys_in_a_task(spark):
    rows = spark.range(2500).selectExpr("if(id < 10, null, id) AS id").unionByName(spark.createDataFrame([(77,)], "id long"))
    dealt = loads.dealt_by_key(rows, "id", task_rows=500)
    assert dealt.rdd.getNumPartitions() == 6 and dealt.count() == 2491
    assert dealt.groupBy("id").count().where("count > 1").collect() == [(77, 2)]


def test_a_table_can_replace_itself(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(10).write.parquet(path)
    assert replace_table(spark.read.parquet(path).where("id > 3"), path).count() == 6
    assert read_stored(spark, path).count() == 6


def test_priorities_are_below_market(spark, small_dir):
    rows = jobs.retention_priorities(spark, small_dir).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.risk_score, r.employee_id))] == list(range(1, len(rows) + 1))
    assert all(r.raise_to_market > 0 and r.latest_score >= 4 for r in rows)


def test_unreadable_text_is_no_change(spark):
    emp = employees(spark, [dict(employee_id=i, termdate=D(2024, 1, 1)) for i in "abc"])
    same = ("Ops", "Analyst", "Texas", "Ann", "Lee", "2015-01-01", "f.csv", dt.datetime(2026, 1, 1))
    feed = spark.createDataFrame([("a", "$50000", "soon", *same), ("b", "", "2024-01-01", *same), ("c", "1", "", *same)],
                                 "employee_id string, salary string, termdate string, department string, job_title string, state string, "
                                 "first_name string, last_name string, hiredate string, source_file string, extracted_at timestamp_ntz")
    found = {r.employee_id: r.changed_columns for r in loads.extract_changes(emp, feed).collect()}
    assert found == {"b": "salary", "c": "salary,termdate"}
