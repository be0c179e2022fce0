"""Relational sources and sinks over Spark's JDBC data source.

The stored HR tables may live in a database.  These readers split a table
read into parallel range queries on a column, and the writer inserts in
batches; both run on the executors.  They need a reachable database and its
JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.sources.tables import SCHEMAS, conform

# Rows per insert statement when writing.
WRITE_BATCH_ROWS = 500


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """A whole stored table, read in ``num_partitions`` range queries on ``partition_column``
    (for example ``hiredate`` for employees), cast to its declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    return conform(df, SCHEMAS[table]) if table in SCHEMAS else df


def read_query_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """The rows of one SQL query run by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Replace (``overwrite``) or extend (``append``) a database table, inserting in batches."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", WRITE_BATCH_ROWS)
     .options(**properties).mode(mode).save())
