"""Turns the raw documents into sampled training sequences, one written stage after another.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.jaccard import near_duplicate_groups
from workforce.llm.lines import remove_repeated_lines
from workforce.llm.mixing import sample_to_targets
from workforce.llm.pieces import encode_sampled
from workforce.llm.quality import keep_good_documents
from workforce.llm.stored import stored
from workforce.sources.tables import read_table


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject junk and remove the lines that a source repeats everywhere."""
    return _recounted(keep_good_documents(docs), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove runs of three lines that stand earlier already; documents left without text go."""
    return _recounted(remove_repeated_lines(docs).filter("trim(text) != ''"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Documents without an id belong to no group and stay.  Rows that repeat an id
    with its text, or a text without an id, become one row.
    """
    groups = near_duplicate_groups(docs)
    first = docs.join(groups.filter("component_id = doc_id").select("doc_id").distinct(), "doc_id").select(docs.columns)
    kept = first.union(docs.filter("doc_id is null"))
    repeated = stored(docs.groupBy(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key")).count().filter("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    # Only repeated rows move with their texts.
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens, with small sources, languages and topics lifted."""
    return sample_to_targets(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled piece ids of every document that is left."""
    return encode_sampled(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
