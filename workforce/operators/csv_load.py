"""Loading HR extracts from CSV files, with an account of what could not be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.text import strip_ws
from workforce.operators.loads import DATE_COLUMNS, FEED_REQUIRED, has_id, load_extract, typed
from workforce.session import scratch_path
from workforce.sources.csv_extract import read_extract
from workforce.sources.tables import EMPLOYEE_COLUMNS
from workforce.sources.versions import append_table, replace_table

PARSED_COLUMNS = (*DATE_COLUMNS, "salary")


def load_csv_extracts(spark: SparkSession, extracts: dict[str, str], target: str, problems: str, mode: str = "replace") -> DataFrame:
    """Load CSV extracts into the employee table at ``target``; returns what became of each extract's rows.

    ``extracts`` gives the path of each extract, a file or a folder of files, by
    its name.  ``mode`` is "replace" or "append" and holds for both tables.

    The table at ``problems`` keeps what the employee table can't: one row for
    each row without an employee id, with all of its text as JSON, and one for
    each date or salary of the other rows that can't be read.  Its columns are
    source_file, employee_id, column_name (null for whole rows) and value.

    Returns one row per extract: source_file, rows_read, rows_loaded,
    rows_rejected, unreadable_dates and unreadable_salaries.  Raises
    MissingColumnError, before anything is written, if a file lacks a required
    column.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    if not extracts:
        raise ValueError("no extracts to load")
    read = [_texts(read_extract(spark, path, FEED_REQUIRED)).withColumn("source_file", F.lit(name)) for name, path in extracts.items()]
    # Parsed once, as whole files; the steps below read the columns they need.
    staged = scratch_path(spark, "csv-rows")
    reduce(DataFrame.unionByName, read).write.parquet(staged)
    rows = spark.read.parquet(staged)

    (append_table if mode == "append" else replace_table)(_problems(rows), problems)
    load_extract(rows, target, mode="append" if mode == "append" else "overwrite")

    loaded, total = has_id(), lambda columns: sum((F.count_if(has_id() & _unreadable(c)) for c in columns), F.lit(0)).cast("long")
    counted = rows.groupBy("source_file").agg(
        F.count("*").alias("rows_read"), F.count_if(loaded).alias("rows_loaded"), F.count_if(~loaded).alias("rows_rejected"),
        total(DATE_COLUMNS).alias("unreadable_dates"), total(["salary"]).alias("unreadable_salaries"))
    names = spark.createDataFrame([(name,) for name in extracts], "source_file string")
    return names.join(counted, "source_file", "left").na.fill(0)  # extracts without rows count too


def _texts(raw: DataFrame) -> DataFrame:
    """The employee table's columns as text."""
    return raw.select(*((F.col(c) if c in raw.columns else F.lit(None)).cast("string").alias(c) for c in EMPLOYEE_COLUMNS))


def _unreadable(column: str):
    """Whether a raw value is there but can't be read."""
    return (F.coalesce(strip_ws(F.col(column)), F.lit("")) != "") & typed(column).isNull()


def _problems(rows: DataFrame) -> DataFrame:
    whole = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.to_json(F.struct(*EMPLOYEE_COLUMNS)).alias("value")))
    values = F.filter(F.array(*(F.when(_unreadable(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in PARSED_COLUMNS)),
                      lambda x: x.isNotNull())
    return rows.select("source_file", strip_ws(F.col("employee_id")).alias("employee_id"), F.inline(F.when(has_id(), values).otherwise(whole)))
