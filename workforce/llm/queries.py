"""Jobs over the stored text, page and embedding tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.jaccard import near_duplicate_groups
from workforce.llm.lines import remove_repeated_lines
from workforce.llm.main_text import main_text
from workforce.llm.mixing import sample_to_targets
from workforce.llm.neighbours import nearest_neighbours
from workforce.llm.personal_data import KINDS, personal_data, span_list
from workforce.llm.pieces import encode_sampled
from workforce.llm.quality import quality_verdicts
from workforce.llm.repeats import remove_repeated_passages
from workforce.llm.simhash import simhash_groups
from workforce.llm.token_counts import count_tokens
from workforce.llm.whitening import whiten
from workforce.sources.tables import read_table


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has: word counts and a digest of what stays."""
    return (remove_repeated_passages(read_table(spark, data_dir, "documents"), 50)
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated runs of three lines."""
    return (remove_repeated_lines(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed_lines", F.col("text").alias("kept_text")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document: three-word shingles, at least nine tenths in common."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of every document and whether to keep it."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts per kind, a digest of the fixed patterns' spans, and all spans."""
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(span_list("base_spans"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored web page."""
    return main_text(read_table(spark, data_dir, "pages"))


def sampled_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as sampled piece ids for training."""
    return encode_sampled(read_table(spark, data_dir, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus's tokens, with small sources, languages and topics lifted."""
    return sample_to_targets(read_table(spark, data_dir, "documents")).drop("text", "n_chars")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group of fingerprints at most four bits apart."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first four principal components, scaled to equal variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
