"""Rules of the jobs on small hand-built rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders
from workforce.functions import dates, labels, numeric, text
from workforce.operators import compensation, loads, performance, roster
from workforce.sources.wages import flatten_wages


def one(spark, expr, value=None, ddl="x double"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_round_even_ties_and_negative_zero(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (-0.04,), (2.5,), (3.5,)], "x double")
    got = [r[0] for r in df.select(numeric.round_even(F.col("x"), 1)).collect()]
    # 0.25 * 10 and 0.35 * 10 are exact ties in double arithmetic: halves go to even.
    assert got[0] == 0.2 and got[1] == 0.4
    assert str(got[2]) == "0.0"
    assert [r[0] for r in df.select(numeric.round_even(F.col("x"))).collect()][3:] == [2.0, 4.0]


def test_whole_years_leap_day_and_negative(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28), 0), (dt.date(2000, 2, 29), dt.date(2001, 3, 1), 1),
            (dt.date(2020, 5, 10), dt.date(2018, 5, 11), -1), (dt.date(2020, 5, 10), dt.date(2018, 5, 10), -2)]
    df = spark.createDataFrame(rows, "a date, b date, want int")
    for r in df.select(dates.whole_years(F.col("a"), F.col("b")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_parse_date_layouts(spark):
    df = spark.createDataFrame([("2020-01-02",), ("01/02/2020",), ("2020-01-02 00:00:00",), ("unknown",),
                                ("13/45/2020",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(dates.parse_date(F.col("s"))).collect()]
    assert got[:3] == [dt.date(2020, 1, 2)] * 3
    assert got[3:] == [None] * 4


@pytest.mark.parametrize("gap,band", [(-10.1, "Below Market"), (-10.0, "At Market"), (10.0, "At Market"),
                                      (10.1, "Above Market"), (None, "Unknown")])
def test_salary_band_edges(spark, gap, band):
    assert one(spark, labels.salary_band(F.col("x")), gap) == band


@pytest.mark.parametrize("score,tier", [(0.3499, "Low"), (0.35, "Medium"), (0.6499, "Medium"), (0.65, "High")])
def test_risk_tiers(spark, score, tier):
    assert one(spark, labels.risk_tier(F.col("x")), score) == tier


@pytest.mark.parametrize("score,word", [(1, "Poor"), (2, "Needs Improvement"), (3, "Satisfactory"), (4, "Good"),
                                        (5, "Excellent"), (0, "Good"), (3.5, "Good")])
def test_score_words(spark, score, word):
    assert one(spark, labels.score_word(F.col("x")), float(score)) == word


def test_display_text(spark):
    df = spark.createDataFrame([(88270.4, -37.0), (-1234.5, 4.5), (0.0, 0.0), (None, None)], "a double, g double")
    got = df.select(text.dollars(F.col("a")), text.signed_percent(F.col("g"))).collect()
    assert [tuple(r) for r in got] == [("$88,270", "-37.0%"), ("-$1,234", "+4.5%"), ("$0", "+0.0%"), ("N/A", "N/A")]
    assert one(spark, text.display_feature_name(F.col("x")), "salary_vs_dept_avg", "x string") == "Salary Vs Dept Avg"


def test_title_quartiles_interpolate(spark):
    emp = builders.employees(spark, [dict(employee_id=f"E{i}", job_title="T", salary=Decimal(s))
                                     for i, s in enumerate(["10", "20", "30", "45"])] +
                             [dict(employee_id="X1", job_title="Two", salary=Decimal("1")),
                              dict(employee_id="X2", job_title="Two", salary=Decimal("2"))])
    rows = compensation.title_quartiles(emp).collect()
    assert [(r.job_title, r.salary_count, r.p25, r.p50, r.p75) for r in rows] == [("T", 4, 18.0, 25.0, 34.0)]


def _wage_payload(series, status="REQUEST_SUCCEEDED"):
    import json
    return json.dumps({"status": status, "Results": {"series": series}})


def test_wage_flatten_rules(spark):
    # Made-up service responses for the test.
    good = _wage_payload([
        {"seriesID": "A", "data": [{"value": "91,500"}, {"value": "80,000"}]},
        {"seriesID": "B", "data": [{"value": "-"}]},
        {"seriesID": "C", "data": []},
        {"seriesID": "D", "data": [{"year": "2024"}]},
        {"seriesID": "A", "data": [{"value": "95,000"}]},
    ])
    rows = [(1, dt.datetime(2025, 1, 1), "2024", good),
            (2, dt.datetime(2025, 1, 2), "2024", _wage_payload([], status="REQUEST_NOT_PROCESSED")),
            (3, dt.datetime(2025, 1, 3), "2024", good[:40])]
    df = spark.createDataFrame(rows, "response_id bigint, requested_at timestamp_ntz, request_year string, payload string")
    got = {(r.response_id, r.series_id): r.wage for r in flatten_wages(df).collect()}
    assert got == {(1, "A"): 95000.0, (1, "B"): None, (1, "D"): 0.0}


def test_benchmark_sources_and_title_key(spark):
    emp = builders.employees(spark, [
        dict(employee_id="E1", job_title="Data Analyst", salary=Decimal("90000")),
        dict(employee_id="E2", job_title=" data analyst\t", salary=Decimal("100000")),
        dict(employee_id="E3", job_title="Clerk", salary=Decimal("10")),
        dict(employee_id="E4", job_title="Clerk", salary=Decimal("20")),
        dict(employee_id="E5", job_title="Clerk", salary=Decimal("30")),
        dict(employee_id="E6", job_title="Clerk", salary=None),
        dict(employee_id="E7", job_title="Solo", salary=Decimal("1")),
        dict(employee_id="E8", job_title=None),
        dict(employee_id="E9", job_title="Banded", salary=Decimal("0")),
    ])
    series = spark.createDataFrame([("Data Analyst", "S1", "x"), ("Banded", "S2", "y")],
                                   "job_title string, series_id string, occupation string")
    bands = spark.createDataFrame([("Banded", Decimal("1"), Decimal("2"), Decimal("3"))],
                                  "job_title string, band_low decimal(12,2), band_mid decimal(12,2), band_high decimal(12,2)")
    # Made-up service response: S2's latest wage is zero, so the static band applies.
    payload = _wage_payload([{"seriesID": "S1", "data": [{"value": "100,000"}]}, {"seriesID": "S2", "data": [{"value": "0"}]}])
    resp = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "2024", payload)],
                                 "response_id bigint, requested_at timestamp_ntz, request_year string, payload string")
    bench = compensation.build_benchmarks(emp, series, bands, resp)
    got = {r.job_title: (r.benchmark_low, r.benchmark_mid, r.benchmark_high, r.source) for r in bench.collect()}
    assert got["Data Analyst"] == (70000.0, 100000.0, 140000.0, "BLS OES")
    assert got["Banded"] == (1.0, 2.0, 3.0, "static")
    assert got["Clerk"] == (15.0, 20.0, 25.0, "internal_quartiles")
    assert "Solo" not in got and " data analyst\t" not in got
    cmp = {r.employee_id: r for r in compensation.compare_salaries(emp, bench).collect()}
    assert len(cmp) == 9
    assert cmp["E2"].benchmark_mid == 100000.0 and cmp["E2"].salary_band == "At Market"
    assert cmp["E1"].salary_vs_market_pct == -10.0 and cmp["E1"].salary_band == "At Market"
    assert cmp["E8"].salary_band == "Unknown" and cmp["E6"].salary_band == "Unknown"
    assert cmp["E9"].salary_vs_market_pct == -100.0


def test_live_view_picks_state_row_then_latest(spark):
    emp = builders.employees(spark, [dict(employee_id="E1", job_title="Analyst", state="New York", salary=Decimal("95000")),
                                     dict(employee_id="E2", job_title="ANALYST", state="Ohio", salary=Decimal("85000")),
                                     dict(employee_id="E3", job_title="Analyst", state=None, salary=None)])
    bench = spark.createDataFrame([
        (1, "analyst", None, None, Decimal("100000"), None, "BLS", dt.date(2025, 1, 1), None),
        (2, "Analyst", None, None, Decimal("120000"), None, "BLS", dt.date(2026, 1, 1), None),
        (3, "Analyst", "New York", None, Decimal("110000"), None, "BLS", dt.date(2024, 1, 1), None),
    ], "id bigint, job_title string, state string, benchmark_low decimal(12,2), benchmark_mid decimal(12,2), "
       "benchmark_high decimal(12,2), source string, as_of_date date, created_at timestamp_ntz")
    risk = spark.createDataFrame([("E1", Decimal("0.7"), "High", "a", "b", "c", "v", None)],
                                 "employee_id string, risk_score decimal(5,4), risk_label string, top_factor_1 string, "
                                 "top_factor_2 string, top_factor_3 string, model_version string, scored_at timestamp_ntz")
    got = {r.employee_id: r for r in roster.live_view(emp, risk, bench).collect()}
    assert got["E1"].market_salary_mid == Decimal("110000.00") and got["E1"].salary_vs_market_pct == -13.6
    assert got["E1"].location == "HQ" and got["E2"].location == "Branch"
    assert got["E2"].market_salary_mid == Decimal("120000.00") and got["E2"].salary_vs_market_pct == -29.2
    assert got["E2"].attrition_risk_label == "N/A" and got["E2"].attrition_risk_score == Decimal("0.0000")
    assert got["E3"].salary_vs_market_pct is None
    matches = roster.state_benchmark_matches(emp, bench).collect()
    assert sorted((m.employee_id, m.benchmark_id) for m in matches) == [
        ("E1", 1), ("E1", 2), ("E1", 3), ("E2", 1), ("E2", 2), ("E3", 1), ("E3", 2)]


def _summary(spark, rows, emps=None):
    emp = builders.employees(spark, emps or [dict(employee_id="A")])
    return {r.employee_id: r for r in performance.performance_summary(builders.reviews(spark, rows), emp).collect()}


def test_summary_seed_cases(spark):
    d = dt.date
    rows = [(1, "E001", d(2021, 12, 31), "Good", 3.5), (2, "E001", d(2022, 12, 31), "Excellent", 4.8),
            (3, "E001", d(2023, 12, 31), "Excellent", 4.9),
            (4, "E002", d(2021, 12, 31), "Good", 3.2), (5, "E002", d(2022, 12, 31), "Good", 3.5),
            (6, "E002", d(2023, 12, 31), "Good", 4.2),
            (7, "E004", d(2022, 12, 31), "Excellent", 5.0), (8, "E004", d(2023, 12, 31), "Excellent", 4.7)]
    s = _summary(spark, rows)
    assert (s["E001"].avg_score, s["E001"].trend_slope, s["E001"].trend_direction) == (4.4, 0.7, "Improving")
    assert (s["E001"].yoy_delta_latest, s["E001"].high_performer_streak, s["E001"].at_risk_flag) == (0.1, 2, False)
    assert (s["E002"].avg_score, s["E002"].trend_slope, s["E002"].high_performer_streak) == (3.63, 0.5, 1)
    assert (s["E004"].avg_score, s["E004"].trend_slope, s["E004"].trend_direction) == (4.85, -0.3, "Declining")
    assert s["E004"].first_name is None and s["E004"].review_count == 2


def test_summary_boundaries(spark):
    d = dt.date
    rows = [(1, "S", d(2020, 1, 1), "x", 1.0), (2, "S", d(2021, 1, 1), "x", 1.0), (3, "S", d(2022, 1, 1), "x", 1.3),
            (4, "O", d(2020, 1, 1), "Good", 4.0),
            (5, "R1", d(2020, 1, 1), "x", 2), (6, "R1", d(2021, 1, 1), "x", 2), (7, "R1", d(2022, 1, 1), "x", 3),
            (8, "R2", d(2020, 1, 1), "x", 3), (9, "R2", d(2021, 1, 1), "x", 2), (10, "R2", d(2022, 1, 1), "x", 2),
            (11, "N", d(2020, 1, 1), "x", 5), (12, "N", d(2021, 1, 1), "Pending", None), (13, "N", d(2022, 1, 1), "x", 5),
            # Same-day reviews order by id, and a late-loaded old review sits by its date.
            (30, "D", d(2020, 1, 1), "x", 4), (21, "D", d(2020, 1, 1), "x", 1), (40, "D", d(2019, 6, 1), "x", 5)]
    s = _summary(spark, rows)
    assert s["S"].trend_direction == "Stable" and s["S"].trend_slope == 0.15
    assert (s["O"].trend_slope, s["O"].trend_direction, s["O"].yoy_delta_latest, s["O"].high_performer_streak) == (
        0.0, "Stable", 0.0, 1)
    assert s["R1"].at_risk_flag is False and s["R2"].at_risk_flag is True
    assert s["N"].trend_slope is None and s["N"].trend_direction == "Stable"
    assert s["N"].high_performer_streak == 1 and s["N"].avg_score == 5.0
    assert s["D"].latest_score == 4.0 and s["D"].yoy_delta_latest == 3.0 and s["D"].trend_slope == -0.5
    assert s["D"].first_review_year == 2019


def test_unknown_labels_get_default_only_without_any_score(spark):
    d = dt.date
    emp = builders.employees(spark, [dict(employee_id="A")])
    no_scores = builders.reviews(spark, [(1, "A", d(2020, 1, 1), "Pending", None), (2, "A", d(2021, 1, 1), "Good", None),
                                         (3, "A", d(2022, 1, 1), "good", None)])
    got = [r.score for r in performance.performance_trends(no_scores, emp).orderBy("id").collect()]
    assert got == [3.0, 4.0, 3.0]
    some = builders.reviews(spark, [(1, "A", d(2020, 1, 1), "Pending", None), (2, "A", d(2021, 1, 1), "Good ", None),
                                    (3, "A", d(2022, 1, 1), "Poor", 2.5)])
    got = [(r.score, r.yoy_delta) for r in performance.performance_trends(some, emp).orderBy("id").collect()]
    assert got == [(None, None), (None, None), (2.5, None)]


def test_trends_delta_across_days_and_within_day(spark):
    d = dt.date
    rows = [(5, "A", d(2020, 1, 1), "x", 3.0), (2, "A", d(2020, 1, 1), "x", 4.0), (9, "A", d(2021, 1, 1), "x", 1.5),
            (1, "B", d(2020, 1, 1), "x", 2.0)]
    emp = builders.employees(spark, [dict(employee_id="A")])
    got = {r.id: r.yoy_delta for r in performance.performance_trends(builders.reviews(spark, rows), emp).collect()}
    assert got == {2: None, 5: -1.0, 9: -1.5, 1: None}


def test_migrate_rules_and_required_columns(spark):
    # Made-up raw extract rows for the test.
    feed = spark.createDataFrame([
        (" E1\t", "A", "B", "1990-01-31", "01/15/2020", "", "$85,000"),
        ("E2", "C", "D", "2020-01-02 00:00:00", "junk", None, "85,000.00"),
        ("  ", "E", "F", None, None, None, "n/a"),
        (None, "G", "H", None, None, None, "1"),
    ], "employee_id string, first_name string, last_name string, birthdate string, hiredate string, "
       "termdate string, salary string")
    got = {r.employee_id: r for r in loads.typed_feed(feed).collect()}
    assert set(got) == {"E1", "E2"}
    assert got["E1"].birthdate == dt.date(1990, 1, 31) and got["E1"].hiredate == dt.date(2020, 1, 15)
    assert got["E1"].salary is None and got["E2"].salary == Decimal("85000.00")
    assert got["E2"].birthdate == dt.date(2020, 1, 2) and got["E2"].hiredate is None
    with pytest.raises(loads.MissingColumnError):
        loads.typed_feed(feed.drop("hiredate"))


def test_insert_ignore_is_idempotent_and_keeps_stored(spark):
    emp = builders.employees(spark, [dict(employee_id="E1", first_name="Stored")])
    feed = spark.createDataFrame([
        ("E1", "New", "X", "2020-01-01", dt.datetime(2025, 1, 1)),
        ("E2", "Later", "X", "2020-01-01", dt.datetime(2025, 2, 1)),
        ("E2", "Bob", "X", "2020-01-01", dt.datetime(2025, 1, 1)),
        ("E2", "Al", "X", "2020-01-01", dt.datetime(2025, 1, 1)),
        ("E2 ", None, "X", "2020-01-01", dt.datetime(2025, 1, 1)),
    ], "employee_id string, first_name string, last_name string, hiredate string, extracted_at timestamp_ntz")
    once = loads.insert_new_ids(emp, feed)
    got = {r.employee_id: r.first_name for r in once.collect()}
    assert got == {"E1": "Stored", "E2": "Al"}
    twice = loads.insert_new_ids(once, feed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_approx_quartiles_rank_error(spark, small_dir):
    import math

    from workforce import jobs

    emp = jobs.Tables(spark, small_dir).employees
    exact = {}
    for r in emp.where(F.col("job_title").isNotNull() & F.col("salary").isNotNull()).select("job_title", "salary").collect():
        exact.setdefault(r.job_title, []).append(float(r.salary))
    got = {r.job_title: r for r in jobs.title_quartiles_approx(spark, small_dir).collect()}
    assert set(got) == {t for t, v in exact.items() if len(v) >= 3}
    for title, row in got.items():
        vals = sorted(exact[title])
        n = len(vals)
        assert row.salary_count == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in vals
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - want_rank) for r in ranks) <= math.ceil(0.01 * n)


def test_high_only_ranking(spark, small_dir):
    from workforce import jobs

    rows = jobs.risk_ranking(spark, small_dir, high_only=True).collect()
    assert rows and all(r.risk_label == "High" for r in rows)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_load_extract_replace_and_append(spark, tmp_path):
    # Made-up raw extract rows for the test.
    feed = spark.createDataFrame([(" E1", "A", "B", "2020-01-01", "1,000"), ("E2", "C", "D", "junk", "x")],
                                 "employee_id string, first_name string, last_name string, hiredate string, salary string")
    target = str(tmp_path / "employees")
    assert loads.load_extract(feed, target).count() == 2
    assert loads.load_extract(feed, target, mode="append").count() == 4
    assert loads.load_extract(feed, target).count() == 2
    with pytest.raises(ValueError):
        loads.load_extract(feed, target, mode="merge")


def test_scoring_without_saved_model_raises(spark, tmp_path):
    from workforce import jobs
    from workforce.operators.models import Bundle

    data = tmp_path / "data"
    builders.employees(spark, [dict(employee_id="E1")]).write.parquet(str(data / "employees.parquet"))
    with pytest.raises(FileNotFoundError):
        jobs.score_attrition(spark, str(data))
    with pytest.raises(FileNotFoundError):
        Bundle.load(spark, str(tmp_path / "nothing-here"))


def _risk(spark, rows):
    return spark.createDataFrame([(e, Decimal(str(s)), "x", None, None, None, None, None) for e, s in rows],
                                 "employee_id string, risk_score decimal(5,4), risk_label string, top_factor_1 string, "
                                 "top_factor_2 string, top_factor_3 string, model_version string, scored_at timestamp_ntz")


def test_stored_auc_counts_ties_half(spark):
    from workforce.operators import risk

    rnd = __import__("random").Random(3)
    emps, scores = [], []
    for i in range(300):
        left = rnd.random() < 0.3
        emps.append(dict(employee_id=f"E{i}", termdate=dt.date(2020, 1, 1) if left else None))
        scores.append((f"E{i}", rnd.choice([0.1, 0.25, 0.5, 0.5, 0.9]) if left else rnd.choice([0.1, 0.25, 0.5])))
    scores.append(("ghost", 0.99))  # an id with no employee row is ignored
    got = risk.roc_auc(_risk(spark, scores), builders.employees(spark, emps)).first()
    label = {e["employee_id"]: e["termdate"] is not None for e in emps}
    pos = [s for e, s in scores if label.get(e) is True]
    neg = [s for e, s in scores if label.get(e) is False]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert (got.leavers, got.stayers) == (len(pos), len(neg))
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_classification_report_zero_denominators(spark):
    from workforce.operators import risk

    emps = builders.employees(spark, [dict(employee_id="A", termdate=None), dict(employee_id="B", termdate=None)])
    rows = {r["class"]: r for r in risk.classification_report(_risk(spark, [("A", 0.1), ("B", 0.2)]), emps).collect()}
    assert (rows["1"].precision, rows["1"].recall, rows["1"].f1, rows["1"].support) == (0.0, 0.0, 0.0, 0)
    assert (rows["0"].precision, rows["0"].recall, rows["0"].f1, rows["0"].support) == (1.0, 1.0, 1.0, 2)
    assert rows["accuracy"].f1 == 1.0 and rows["accuracy"].precision is None
    assert rows["macro avg"].f1 == 0.5 and rows["weighted avg"].f1 == 1.0


def test_wage_values_as_json_numbers(spark):
    import json

    # Made-up service response for the test.
    payload = json.dumps({"status": "REQUEST_SUCCEEDED", "Results": {"series": [
        {"seriesID": "N", "data": [{"value": 91500}]}, {"seriesID": "E", "data": [{"value": ""}]}]}})
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "2024", payload)],
                               "response_id bigint, requested_at timestamp_ntz, request_year string, payload string")
    got = {r.series_id: r.wage for r in flatten_wages(df).collect()}
    assert got == {"N": 91500.0, "E": None}


def test_review_extract_and_missing_inputs(spark, tmp_path):
    from workforce.sources import csv_extract

    # Made-up review rows for the test.
    path = tmp_path / "reviews.csv"
    path.write_text("Employee ID,Review Date,Performance,Score\n"
                    " E1,2021-12-31,Good,4.0\nE1,2021-12-31,Poor,1.0\nE1,12/31/2020,Good,\nE2,bad,Good,3\n")
    rows = csv_extract.read_review_extract(spark, str(path)).orderBy("id").collect()
    assert [(r.id, r.employee_id, r.score) for r in rows] == [
        (1, "E1", None), (2, "E1", Decimal("1.00")), (3, "E1", Decimal("4.00")), (4, "E2", Decimal("3.00"))]
    assert rows[0].review_date == dt.date(2020, 12, 31) and rows[3].review_date is None
    empty = csv_extract.read_extract_or_empty(spark, str(tmp_path / "absent.csv"), ["employee_id", "risk_score"])
    assert empty.count() == 0 and empty.columns == ["employee_id", "risk_score"]
    assert csv_extract.normalise_header(" Job Title ") == "job_title"
    assert csv_extract.normalise_header("EmployeeID") == "employee_id"


def test_display_timestamp_and_flag(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 5, 12, 29), True)], "t timestamp_ntz, f boolean")
    assert tuple(df.select(text.display_timestamp(F.col("t")), text.yes_no(F.col("f"))).first()) == (
        "05 Apr 2026, 12:29", "Yes")
