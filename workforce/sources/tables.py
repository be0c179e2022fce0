"""The stored HR tables and their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.sources.versions import read_stored

EMPLOYEE_COLUMNS = (
    "employee_id", "first_name", "last_name", "gender", "birthdate", "hiredate", "termdate",
    "department", "job_title", "state", "city", "education_level", "salary",
)

# Declared types of the stored tables (Spark DDL); audit timestamps included.
SCHEMAS = {
    "employees": (
        "employee_id string, first_name string, last_name string, gender string, birthdate date, "
        "hiredate date, termdate date, department string, job_title string, state string, "
        "city string, education_level string, salary decimal(12,2), created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "performance_ratings": (
        "id bigint, employee_id string, review_date date, performance string, score decimal(4,2), "
        "reviewer string, notes string, created_at timestamp_ntz"),
    "salary_benchmarks": (
        "id bigint, job_title string, state string, benchmark_low decimal(12,2), "
        "benchmark_mid decimal(12,2), benchmark_high decimal(12,2), source string, "
        "as_of_date date, created_at timestamp_ntz"),
    "attrition_risk": (
        "employee_id string, risk_score decimal(5,4), risk_label string, top_factor_1 string, "
        "top_factor_2 string, top_factor_3 string, model_version string, scored_at timestamp_ntz"),
    "wage_series": "job_title string, series_id string, occupation string",
    "pay_bands": "job_title string, band_low decimal(12,2), band_mid decimal(12,2), band_high decimal(12,2)",
    "wage_responses": "response_id bigint, requested_at timestamp_ntz, request_year string, payload string",
    "employee_feed": (
        "employee_id string, first_name string, last_name string, gender string, birthdate string, "
        "hiredate string, termdate string, department string, job_title string, state string, "
        "city string, education_level string, performance_rating string, salary string, "
        "source_file string, extracted_at timestamp_ntz"),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table from a folder of Parquet files, cast to its declared schema.

    Columns are selected by name, so later projections prune the scan.
    """
    df = read_stored(spark, table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, casting each; absent ones become typed nulls."""
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(ddl)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in struct.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
