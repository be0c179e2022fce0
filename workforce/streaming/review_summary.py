"""Keep the per-employee review summary current while reviews arrive.

Reviews stream in from a folder of Parquet files, in any order and in any
number of micro-batches.  Each micro-batch

1. lands its reviews in ``<state>/reviews/batch=<id>/bucket=<b>`` (the batch
   folder is overwritten on replay, so a restarted batch neither loses nor
   double-counts rows; ``b`` is a hash bucket of the employee id);
2. recomputes the summary of every employee it touches from all landed
   reviews of those employees, reading only the buckets it touched, with the
   same rules as the batch summary, so a late review with an old date lands
   in the right place of the history;
3. writes ``<state>/summary/batch=<id>``: the previous version without the
   touched employees plus their new rows.

The streaming checkpoint records which files made up each batch, so after a
stop the query resumes from the first uncommitted batch with the same input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import performance as perf
from workforce.sources.tables import SCHEMAS, conform


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _summary_path(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, "summary", f"batch={batch_id}")


def _latest_batch(spark: SparkSession, state_dir: str) -> int | None:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(state_dir, "summary"))
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return max(ids) if ids else None


# Hash buckets of the landed review history; a micro-batch reads back only
# the buckets of the employees it touches.
HISTORY_BUCKETS = 256


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(HISTORY_BUCKETS)).cast("int")


def _flag_path(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, "any_score", f"batch={batch_id}")


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Land one micro-batch and refresh the summary rows of the employees it touches.

    Whether any landed review carries a stored score decides how unknown
    labels resolve; that flag is kept per batch, and the batch that first
    turns it on recomputes every employee.
    """
    spark = batch.sparkSession
    reviews_dir = os.path.join(state_dir, "reviews")
    batch_dir = os.path.join(reviews_dir, f"batch={batch_id}")
    (batch.withColumn("bucket", _bucket(F.col("employee_id")))
     .write.mode("overwrite").partitionBy("bucket").parquet(batch_dir))
    landed_batch = spark.read.parquet(batch_dir)
    touched = landed_batch.select("employee_id").distinct()
    # At most HISTORY_BUCKETS small integers.
    buckets = [r[0] for r in landed_batch.select("bucket").distinct().collect()]
    if not buckets:
        return
    previous, previous_flag = None, False
    for earlier in range(batch_id - 1, -1, -1):
        if _exists(spark, os.path.join(_summary_path(state_dir, earlier), "_SUCCESS")):
            previous = spark.read.parquet(_summary_path(state_dir, earlier))
            previous_flag = bool(spark.read.parquet(_flag_path(state_dir, earlier)).first()["any_score"])
            break
    flag = previous_flag or not landed_batch.where(
        F.col("score").isNotNull() & F.col("review_date").isNotNull()).isEmpty()
    history = spark.read.parquet(reviews_dir).where(F.col("batch") <= batch_id)
    if flag != previous_flag and previous is not None:
        # Unknown labels of earlier employees resolve differently from now on.
        affected = history.drop("batch", "bucket")
        touched = affected.select("employee_id").distinct()
    else:
        affected = (history.where(F.col("bucket").isin(buckets)).drop("batch", "bucket")
                    .join(touched, "employee_id", "left_semi"))
    fresh = perf.summarise_ordered(perf.order_reviews(perf.resolve_scores(affected, any_score=flag)))
    current = fresh if previous is None else previous.join(touched, "employee_id", "left_anti").unionByName(fresh)
    current.write.mode("overwrite").parquet(_summary_path(state_dir, batch_id))
    spark.createDataFrame([(flag,)], "any_score boolean").write.mode("overwrite").parquet(_flag_path(state_dir, batch_id))


def start_review_stream(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Start the stream over the review files at ``source``; returns the StreamingQuery.

    ``source`` is a folder of Parquet files, or one file, in which case its
    folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(SCHEMAS["performance_ratings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        source = hpath.getParent().toString()
    stream = conform(reader.parquet(source), SCHEMAS["performance_ratings"])
    writer = (stream.writeStream
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_summary(spark: SparkSession, state_dir: str, employees: DataFrame) -> DataFrame:
    """The latest summary version with employee attributes attached."""
    latest = _latest_batch(spark, state_dir)
    if latest is None:
        empty = spark.createDataFrame([], perf.summarise_ordered(
            perf.order_reviews(perf.resolve_scores(conform(spark.createDataFrame([], SCHEMAS["performance_ratings"]),
                                                           SCHEMAS["performance_ratings"])))).schema)
        return perf.attach_attributes(empty, employees)
    return perf.attach_attributes(spark.read.parquet(_summary_path(state_dir, latest)), employees)
