"""Distributed building blocks checked against brute force, and plan shapes."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import builders
from workforce import jobs
from workforce.operators import attrition, performance
from workforce.operators.ranking import global_rank, top_n
from workforce.streaming import review_summary


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0.1, 0.2, 0.3, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(7)
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r["rank"], r["id"]) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_top_n_ties(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id int, g int").repartition(5)
    got = [(r["rank"], r["id"]) for r in top_n(df, 4, [F.col("g").desc(), F.col("id").asc()]).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 5), (3, 8), (4, 11)]


@pytest.mark.parametrize("n,dims,dupes", [(300, 4, 0), (120, 14, 20), (2, 3, 0)])
def test_exact_neighbours_match_brute_force(spark, n, dims, dupes):
    rng = np.random.default_rng(n)
    pts = rng.normal(size=(n, dims))
    pts[: n // 10] *= 8  # a few far outliers that need wide bands
    for i in range(dupes):
        pts[n - 1 - i] = pts[i]
    cols = [f"c{j}" for j in range(dims)]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)],
                               "_pid bigint, " + ", ".join(f"{c} double" for c in cols))
    got = {}
    for r in attrition.exact_neighbours(df, cols, k=5).collect():
        got.setdefault(r["_pid"], {})[r["nb_rank"]] = r["nb_key"]
    for i in range(n):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(n) if j != i)[:5]
        want = [j for _, j in order]
        have = [got[i][k] for k in sorted(got[i])]
        # Equal distances may swap places only among themselves.
        assert [round(d[j], 9) for j in have] == [round(d[j], 9) for j in want]


def test_stratified_split_sizes_and_order_independence(spark, small_dir):
    feats = jobs.attrition_features(spark, small_dir)
    a = {r.employee_id: r.in_test for r in attrition.stratified_split(feats).collect()}
    b = {r.employee_id: r.in_test for r in attrition.stratified_split(feats.repartition(13).orderBy(F.rand(3))).collect()}
    assert a == b
    counts = feats.groupBy("is_terminated").count().collect()
    labels = {r.employee_id: r.is_terminated for r in feats.collect()}
    for c in counts:
        chosen = sum(1 for e, t in a.items() if t and labels[e] == c["is_terminated"])
        assert abs(chosen - 0.2 * c["count"]) <= 1
    assert abs(sum(a.values()) - 0.2 * len(a)) <= 1


def test_neighbour_search_moves_only_pairs_that_can_settle_a_point(spark):
    # The first four points share a cell, but only two of them are near each other in all columns.
    pts = spark.createDataFrame([(1, 0.1, 0.0), (2, 0.2, 0.1), (3, 0.3, 9.0), (4, 0.4, 20.0), (5, 7.0, 0.0)], "_pid long, a double, b double")
    pts = pts.selectExpr("*", "a _g0", "1L _w", "1L _need")
    pairs = lambda everything: {(r._pid, r.nb_key) for r in attrition._pairs_in_reach(pts.select("_pid"), pts, ["a", "b"], ["_g0"], 1.0, "_pid", everything).collect()}
    assert pairs(False) == {(1, 2), (2, 1)} and len(pairs(True)) == 12


def test_smote_balances_and_interpolates(spark, small_dir):
    split = jobs.models.split_and_fit(jobs.attrition_features(spark, small_dir))
    out = jobs.models.oversampled_training(split)
    counts = {(r.is_terminated, r.is_synthetic): r["count"] for r in out.groupBy("is_terminated", "is_synthetic").count().collect()}
    real = {k[0]: v for k, v in counts.items() if not k[1]}
    synth = sum(v for k, v in counts.items() if k[1])
    assert min(real.values()) + synth == max(real.values())
    test_ids = {r.employee_id for r in split.test.select("employee_id").collect()}
    assert not test_ids & {r.employee_id for r in out.where(F.col("employee_id").isNotNull()).collect()}
    assert out.where(F.col("is_synthetic") & F.col("employee_id").isNotNull()).count() == 0


def test_stream_in_pieces_and_restart_equals_batch(spark):
    d = dt.date
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        emp = "E00000000" if i % 4 == 0 else f"E{rnd.randint(1, 30):08d}"
        rows.append((i + 1, emp, d(2015 + rnd.randint(0, 8), rnd.choice([6, 12]), 30), rnd.choice(["Good", "Poor", "odd"]),
                     None if i % 9 == 0 else round(rnd.uniform(0, 5), 2)))
    reviews = builders.reviews(spark, rows)
    emp = builders.employees(spark, [dict(employee_id=f"E{i:08d}") for i in range(1, 31)])
    want = sorted(map(tuple, performance.performance_summary(reviews, emp).collect()), key=str)

    base = tempfile.mkdtemp(prefix="review-stream-")
    src = os.path.join(base, "src")
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    pieces = [shuffled[i::5] for i in range(5)]
    for k, piece in enumerate(pieces[:3]):
        builders.reviews(spark, piece).coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    state = os.path.join(base, "state")
    q = review_summary.start_review_stream(spark, src + "/*", state, files_per_batch=1)
    q.awaitTermination()
    # A stop and restart with more files: the checkpoint resumes after the committed batches.
    for k, piece in enumerate(pieces[3:], start=3):
        builders.reviews(spark, piece).coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    q = review_summary.start_review_stream(spark, src + "/*", state, files_per_batch=1)
    q.awaitTermination()
    got = sorted(map(tuple, review_summary.current_summary(spark, state, emp).collect()), key=str)
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["salary_comparison", "live_view", "performance_summary", "performance_trends",
                                  "attrition_features", "integrity_audit", "roc_auc", "insert_ignore"])
def test_plans_have_no_cartesian_or_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = jobs.score_labels(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(score)]" in plan
    assert "ReadSchema: struct<id:bigint,score:decimal(4,2)>" in plan


def test_review_order_across_batches_and_partitions(spark):
    from decimal import Decimal

    rnd = random.Random(5)
    d0 = dt.date(2020, 1, 1)
    rows = []
    for i in range(600):
        emp = "HOT" if rnd.random() < 0.4 else f"E{rnd.randint(1, 40):03d}"
        day = d0 + dt.timedelta(days=rnd.choice([0, 0, 1, 5, 30, 365]))
        score = None if rnd.random() < 0.1 else Decimal(rnd.randint(0, 500)) / 100
        rows.append((rnd.randint(1, 10 ** 9) * 1000 + i, emp, day, "x", score))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        resolved = performance.resolve_scores(builders.reviews(spark, rows))
        got = {r.id: (r.prev_score, r.pos_from_end)
               for r in performance.order_reviews(resolved, partitions=5).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    by_emp = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_emp.setdefault(r[1], []).append(r)
    want = {}
    for emp, hist in by_emp.items():
        for k, r in enumerate(hist):
            prev = hist[k - 1][4] if k else None
            want[r[0]] = (prev, len(hist) - k)
    assert got == want


def test_stream_score_flag_turning_on_later(spark):
    d = dt.date
    # First file: no stored scores at all, so unknown labels read as the default;
    # the second file brings a stored score, which turns that off for everyone.
    first = [(1, "A", d(2020, 1, 1), "Pending", None), (2, "B", d(2020, 1, 1), "Good", None)]
    second = [(3, "C", d(2021, 1, 1), "Poor", 1.5)]
    emp = builders.employees(spark, [dict(employee_id=e) for e in "ABC"])
    want = sorted(map(tuple, performance.performance_summary(builders.reviews(spark, first + second), emp).collect()),
                  key=str)
    base = tempfile.mkdtemp(prefix="review-stream-flag-")
    src = os.path.join(base, "src")
    builders.reviews(spark, first).coalesce(1).write.parquet(os.path.join(src, "p0"))
    builders.reviews(spark, second).coalesce(1).write.parquet(os.path.join(src, "p1"))
    state = os.path.join(base, "state")
    review_summary.start_review_stream(spark, src + "/*", state, files_per_batch=1).awaitTermination()
    got = sorted(map(tuple, review_summary.current_summary(spark, state, emp).collect()), key=str)
    assert got == want
    assert {r.employee_id: r.latest_score for r in review_summary.current_summary(spark, state, emp).collect()}["A"] is None


@pytest.mark.parametrize("buckets", [3, 50])
def test_exact_quantiles_match_numpy(spark, buckets):
    from workforce.operators.quantiles import exact_quantiles

    rnd = random.Random(buckets)
    rows = []
    for g, n in (("one", 1), ("two", 2), ("ties", 400), ("hot", 6000), ("wide", 900)):
        for _ in range(n):
            v = rnd.choice([5.0, 7.5]) if g == "ties" else rnd.uniform(-1e6, 1e6) if g == "wide" else float(rnd.randint(0, 99))
            rows.append((g, v))
    rows += [("hot", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(7)
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    # A limit of 0 forces the distributed path; the default takes the in-memory one here.
    for limit in (0, 10 ** 6):
        got = {r.k: r for r in exact_quantiles(df, "k", "x", qs, [f"q{i}" for i in range(len(qs))], buckets=buckets,
                                               in_memory_limit=limit).collect()}
        _check_quantiles(got, rows, qs)


def _check_quantiles(got, rows, qs):
    assert set(got) == {"one", "two", "ties", "hot", "wide"}
    for g in got:
        vals = np.array(sorted(v for k, v in rows if k == g and v is not None))
        assert got[g].n == len(vals)
        for i, q in enumerate(qs):
            want = np.quantile(vals, q)  # linear interpolation at q * (n - 1)
            assert got[g][f"q{i}"] == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_weighted_neighbours_and_copies(spark):
    # Three copies of the origin, two of (1, 0), one far point.
    rows = [(0, 0.0, 0.0, 3), (1, 1.0, 0.0, 2), (2, 10.0, 10.0, 1)]
    df = spark.createDataFrame(rows, "_vid bigint, a double, b double, _w bigint")
    got = {}
    for r in attrition.exact_neighbours(df, ["a", "b"], k=3, key="_vid", weight="_w").collect():
        got.setdefault(r["_vid"], []).append((r["nb_key"], r["cum_before"]))
    # The origin's two other copies fill two ranks; one more point is needed: (1, 0).
    assert sorted(got[0]) == [(1, 0)]
    # (1, 0): one copy of itself, then the origin's three copies cover the rest.
    assert sorted(got[1]) == [(0, 0)]
    assert sorted(got[2]) == [(0, 2), (1, 0)]


def test_smote_with_many_copies(spark):
    # 40 identical leavers and 5 distinct ones against 200 stayers.
    rows = [(f"c{i}", 1, 1.0, 1.0) for i in range(40)] + [(f"d{i}", 1, float(i), -float(i)) for i in range(5)]
    rows += [(f"s{i}", 0, float(i % 7), float(i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "employee_id string, is_terminated int, a double, b double")
    out = attrition.smote(df, ["a", "b"])
    counts = {r.is_terminated: r["count"] for r in out.groupBy("is_terminated").count().collect()}
    assert counts == {0: 200, 1: 200}
    pts = {(r.a, r.b) for r in out.where("is_terminated = 1 and not is_synthetic").collect()}
    for r in out.where("is_synthetic").collect():
        # Every synthetic point lies on a segment between two leaver points.
        assert any(abs((r.a - x1) * (y2 - x2) - (r.b - x2) * (y1 - x1)) < 1e-9
                   and min(x1, y1) - 1e-9 <= r.a <= max(x1, y1) + 1e-9
                   for (x1, x2) in pts for (y1, y2) in pts)


def test_empty_and_tiny_inputs(spark):
    emp = builders.employees(spark, [dict(employee_id="A")])
    none = builders.reviews(spark, [])
    assert performance.performance_summary(none, emp).count() == 0
    assert performance.performance_trends(none, emp).count() == 0
    # One leaver against three stayers: synthetic leavers are copies of it.
    df = spark.createDataFrame([("L", 1, 2.0), ("S1", 0, 0.0), ("S2", 0, 1.0), ("S3", 0, 5.0)],
                               "employee_id string, is_terminated int, a double")
    out = attrition.smote(df, ["a"]).where("is_synthetic").collect()
    assert len(out) == 2 and all(r.a == 2.0 and r.is_terminated == 1 for r in out)


def test_comparison_joins_employees_without_shuffling_them(spark, small_dir):
    plan = _plan(jobs.salary_comparison(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    # The only remaining plan above the employee scan is the broadcast join: no
    # Exchange between the final join and the employee table.
    final_join = plan.split("BroadcastHashJoin", 1)[1]
    stream_side = final_join.split("BroadcastExchange", 1)[0]
    assert "employees.parquet" in stream_side and "Exchange" not in stream_side
