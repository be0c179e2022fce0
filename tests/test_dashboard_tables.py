"""Dashboard tables and exports that callers place themselves."""

from workforce import jobs


def test_top_lists_carry_their_text(spark, small_dir):
    rows = jobs.dashboard_marts(spark, small_dir).where("mart = 'top_risk' and rank = 1").collect()
    found = {r.metric: (r.value, r.text) for r in rows}
    best = jobs.top_risk(spark, small_dir).where("rank = 1").first()
    assert {r.label for r in rows} == {best.employee_id}
    assert found["risk_score"] == (float(best.risk_score), None)
    for name in ("first_name", "department", "job_title", "risk_label", "top_factor_1"):
        assert found[name] == (None, best[name])


def test_a_second_export_replaces_the_first(spark, small_dir, tmp_path):
    out = str(tmp_path / "pay")
    first = jobs.csv_export(spark, small_dir, out).count()
    assert jobs.csv_export(spark, small_dir, out).count() == first


def test_refresh_keeps_stored_benchmarks_whole(spark, small_dir, tmp_path):
    from workforce.sources.tables import Tables, read_table

    out = str(tmp_path / "refresh")
    for _ in range(2):
        exports = {r.export: r.rows for r in jobs.full_refresh(spark, small_dir, task="salary", out_dir=out).collect()}
    stored = Tables(spark, small_dir).salary_benchmarks
    written = read_table(spark, f"{out}/store", "salary_benchmarks")
    assert written.count() == stored.count() + exports["salary_benchmark"]
    assert stored.select("id", "created_at").exceptAll(written.select("id", "created_at")).isEmpty()
