"""Stored tables that stay readable while they are replaced or extended.

A table at `path` starts as a plain Parquet file or folder.  New rows go to
folders of their own in `path` + ".versions".  A numbered list there names the
folders that make up the table; the last list holds.  A list appears at once,
by a rename, when its rows are complete.  So a job that is stopped leaves the
table as it was.

Earlier folders are kept, for readers that still use them.  One job at a time
may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = ".list"


def _files(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _lists(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _files(spark, f"{path}.versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(_LIST))


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """Where the table's rows are now."""
    lists = _lists(spark, path)
    if not lists:
        return [path]
    fs, file = _files(spark, f"{path}.versions/{lists[-1]}")
    stream = fs.open(file)
    try:
        names = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()
    return [f"{path}.versions/{n}" if n else path for n in names]  # an empty name is the plain table


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(*table_folders(spark, path))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make the rows of `df`, which may read the table itself, the table's only rows; returns the table."""
    _publish(df.sparkSession, path, [_written(df, path)])
    return read_stored(df.sparkSession, path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add rows to the table, or start it; returns the table.

    Columns that `df` lacks are null in its rows; it may have no others.
    """
    spark = df.sparkSession
    folders = table_folders(spark, path)
    fs, plain = _files(spark, path)
    if folders == [path] and not fs.exists(plain):
        return replace_table(df, path)
    schema = spark.read.parquet(*folders).schema
    unknown = sorted(set(df.columns) - set(schema.names))
    if unknown:
        raise ValueError(f"the table at {path} has no columns {unknown}")
    rows = df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))
    _publish(spark, path, [*(f[len(path) + len(".versions/"):] for f in folders), _written(rows, path)])
    return read_stored(spark, path)


def _written(df: DataFrame, path: str) -> str:
    name = f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}.versions/{name}")
    return name


def _publish(spark: SparkSession, path: str, names: list[str]) -> None:
    lists = _lists(spark, path)
    number = int(lists[-1].removesuffix(_LIST)) + 1 if lists else 1
    fs, draft = _files(spark, f"{path}.versions/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray("\n".join(names).encode()))
    finally:
        stream.close()
    _, final = _files(spark, f"{path}.versions/{number:09}{_LIST}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job wrote to {path} at the same time")
