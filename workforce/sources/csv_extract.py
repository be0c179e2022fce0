"""Raw CSV extracts: text columns with normalised headers."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnError(ValueError):
    pass


# Header spellings of the same column, after normalisation, and their schema name.
HEADER_ALIASES = {
    "employeeid": "employee_id",
    "emp_id": "employee_id",
    "jobtitle": "job_title",
}


def normalise_header(name: str) -> str:
    """Strip, lower-case and turn each space into an underscore; then apply aliases."""
    norm = name.strip().lower().replace(" ", "_")
    return HEADER_ALIASES.get(norm, norm)


def read_extract(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Headered CSV files with every column read as text, headers normalised.

    ``path`` is one file or a folder of them.  Each file is read by its own
    header, so columns may differ in order or be missing.  Quoted values may
    hold commas, quotes and line breaks.  Raises MissingColumnError if a file
    lacks a required column.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in _data_files(spark, path):
        names = _header(spark, file)
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingColumnError(f"{file} lacks required columns: {missing}")
        if names:
            layouts.setdefault(names, []).append(file)
    if not layouts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in required) or "employee_id string")
    reader = spark.read.options(header=True, escape='"', multiLine=True, enforceSchema=True)
    parts = [reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in names])).csv(files) for names, files in layouts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """The file itself, or the files of a folder but for hidden ones such as success marks."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(at)
    return sorted(s.getPath().toString() for s in found if s.isFile() and s.getPath().getName()[0] not in "._")


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The normalised column names in the first line of a file; none if it is empty."""
    at = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = at.getFileSystem(spark._jsc.hadoopConfiguration()).open(at)
    try:
        line = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(normalise_header(c) for c in next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def read_extract_or_empty(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """As :func:`read_extract`, but a missing optional input is an empty table of ``columns``."""
    if _exists(spark, path):
        return read_extract(spark, path)
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def read_review_extract(spark: SparkSession, path: str) -> DataFrame:
    """A review CSV (employee id, review date, label, optional score) as review rows.

    Such files carry no review id; ids are assigned by a global sort on
    employee, date, score and label, so same-day reviews order by score and
    then label, as the id order does in the stored table.
    """
    from workforce.functions.dates import parse_date
    from workforce.functions.text import strip_ws
    from workforce.operators.ranking import global_rank

    raw = read_extract(spark, path)
    score = F.col("score").try_cast("decimal(4,2)") if "score" in raw.columns else F.lit(None).cast("decimal(4,2)")
    typed = raw.select(strip_ws(F.col("employee_id")).alias("employee_id"),
                       parse_date(F.col("review_date")).alias("review_date"),
                       F.col("performance"), score.alias("score"))
    order = [F.col(c).asc_nulls_last() for c in ("employee_id", "review_date", "score", "performance")]
    ranked = global_rank(typed, order, rank_col="id")
    return ranked.select("id", "employee_id", "review_date", "performance", "score",
                         F.lit(None).cast("string").alias("reviewer"), F.lit(None).cast("string").alias("notes"),
                         F.lit(None).cast("timestamp_ntz").alias("created_at"))
