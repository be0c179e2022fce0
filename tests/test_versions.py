"""Tables stay whole while they are replaced or extended, wherever a job stops."""

import pytest
from pyspark.sql import functions as F

from builders import employees
from workforce import jobs
from workforce.sources import versions
from workforce.sources.tables import read_table, table_path
from workforce.sources.versions import append_table, read_stored, replace_table


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_replace_and_append_start_from_a_plain_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(4).selectExpr("id", "'old' as word").write.parquet(path)
    added = append_table(spark.range(7, 9), path)
    assert ids(added) == [0, 1, 2, 3, 7, 8] and added.where("word is null").count() == 2
    earlier = read_stored(spark, path)
    assert ids(replace_table(earlier.where("id > 2"), path)) == [3, 7, 8]
    assert ids(earlier) == [0, 1, 2, 3, 7, 8]  # readers that began before still find their rows
    assert ids(append_table(spark.range(1), path)) == [0, 3, 7, 8]
    with pytest.raises(ValueError, match="colour"):
        append_table(spark.range(1).withColumn("colour", F.lit(1)), path)


def test_first_write_starts_the_table(spark, tmp_path):
    assert ids(append_table(spark.range(2), str(tmp_path / "new"))) == [0, 1]
    assert ids(replace_table(spark.range(0), str(tmp_path / "empty"))) == []


@pytest.mark.parametrize("write", [replace_table, append_table])
@pytest.mark.parametrize("step", ["rows", "list"])
def test_a_stopped_job_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch, write, step):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(3), path)
    rows = spark.range(50, 60)
    with monkeypatch.context() as patch:
        if step == "rows":  # some rows are written when one can't be computed
            rows = rows.select(F.when(F.col("id") == 59, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
        else:
            patch.setattr(versions, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(BaseException):
            write(rows, path)
    assert ids(read_stored(spark, path)) == [0, 1, 2]
    assert ids(write(spark.range(9, 10), path)) == ([9] if write is replace_table else [0, 1, 2, 9])


def test_benchmarks_are_appended_where_the_live_view_reads_them(spark, small_dir, tmp_path):
    target = table_path(str(tmp_path), "salary_benchmarks")
    before = read_table(spark, small_dir, "salary_benchmarks")
    replace_table(before, target)
    new = jobs.benchmark_write_back(spark, small_dir, target=target)
    after = read_table(spark, str(tmp_path), "salary_benchmarks")
    assert after.count() == before.count() + new.count() and after.select("id").distinct().count() == after.count()
    assert min(ids(new)) > max(ids(before)) and new.where("state is not null").count() == 0


def test_purge_replaces_the_table_it_reads(spark, tmp_path):
    replace_table(employees(spark, [dict(employee_id="a")]), table_path(str(tmp_path), "employees"))
    risk = spark.createDataFrame([("a", 0.5, "Medium"), ("gone", 0.5, "Medium")], "employee_id string, risk_score double, risk_label string")
    replace_table(risk, table_path(str(tmp_path), "attrition_risk"))
    jobs.purge_orphan_risk(spark, str(tmp_path), target=table_path(str(tmp_path), "attrition_risk"))
    assert [r.employee_id for r in read_table(spark, str(tmp_path), "attrition_risk").collect()] == ["a"]
