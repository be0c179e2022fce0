"""Rules that tell usable documents from junk, and lines that a host repeats everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.rows import ROW, addressed, let
from workforce.llm.stored import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def quality_verdicts(docs: DataFrame, min_line_documents: int = 20, min_line_share: float = 0.01, id_column: str = "doc_id",
                     text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Text statistics of every document and whether it is worth keeping.

    A document fails the base rules with under 50 words, or with more than half
    of its words in three-word runs that it repeats.  A line, read without
    outer white space and in lower case, is boilerplate when at least
    `min_line_documents` different texts of its host have it, and at least
    `min_line_share` of them.  The share is low, as a licence or a menu may
    stand on one part of a site only; it keeps short lines that people write
    anew now and then on a host with very many texts.  A document that keeps
    under 50 words, or under half of its words, without its boilerplate lines
    is rejected too.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, n_boilerplate_words and kept.  Null texts have
    no words.  Rows without a host are judged as one host.
    """
    rows = addressed(docs, id_column, text_column)
    common = _boilerplate(rows, host_column, min_line_documents, min_line_share).select(*ROW, "n_boilerplate_words")
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(_spaced(line)) != "")
    symbols = F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))
    measured = (
        rows.select(*ROW, F.col(f"doc.`{id_column}`").alias(id_column), F.coalesce("text", F.lit("")).alias("text"))
        .select(*ROW, id_column, "text", _words("text").alias("words"), lines.alias("lines"))
        .select(*ROW, id_column, F.size("words").cast("long").alias("n_words"),
                F.char_length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                _repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))
    return (
        measured.join(common, ROW, "left").drop(*ROW)
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0).cast("long")))
        .withColumn("base_failed", ~_passes_base(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & _enough_left()))


def keep_good_documents(docs: DataFrame, min_line_documents: int = 20, min_line_share: float = 0.01, id_column: str = "doc_id",
                        text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that `quality_verdicts` keeps, without their boilerplate lines, in the input's columns."""
    rows = addressed(docs, id_column, text_column)
    common = _boilerplate(rows, host_column, min_line_documents, min_line_share)
    lines = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(rest, lambda i: F.element_at(lines, i + 1)), "\n"))
    return (
        # One expression, so that moving the filter towards the scan does not split the texts again and again.
        rows.filter(let(_words("text"), lambda words: _passes_base(F.size(words), _repeated_words(words))))
        .withColumn("n_words", F.size(_words("text"))).join(common, ROW, "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0))).filter(_enough_left())
        .select(F.col("doc").withField(f"`{text_column}`", text).alias("doc")).select("doc.*"))


def _passes_base(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words >= MIN_WORDS) & (100 * n_repeat_words <= MAX_REPEATED_PERCENT * n_words)


def _enough_left() -> Column:
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (left >= MIN_WORDS) & (2 * left >= F.col("n_words"))


def _spaced(text: Column) -> Column:
    return F.translate(text, SPACES, " " * len(SPACES))


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^ \t\n\x0B\f\r]+"), F.lit(0))


def _repeated_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a run of `size` words that the text has twice or more."""
    def covered(runs: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        starts = F.sort_array(F.transform(
            F.filter(runs, lambda x, i: same(x, F.get(runs, i - 1)) | same(x, F.get(runs, i + 1))), lambda x: x["at"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        step = lambda s, at: F.struct((s["n"] + F.least(F.lit(size), at - s["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, none, step, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(runs, covered))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                         lambda i: F.xxhash64(*(F.get(words, i + k - 1) for k in range(size))))
    return F.when(F.size(words) > size, let(hashes, count)).otherwise(0)


def _boilerplate(rows: DataFrame, host_column: str, min_documents: int, min_share: float) -> DataFrame:
    """Per document address: the places of its boilerplate lines and how many words they hold."""
    hosted = rows.select(*ROW, F.coalesce(F.col(f"doc.`{host_column}`").cast("string"), F.lit("")).alias("host"), "text")
    lines = (hosted.select(*ROW, "host", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.lower(F.trim(_spaced(F.col("line"))))).filter("line != ''")
             .withColumn("h", F.xxhash64("line")))
    # Copies of a document count once: a line is boilerplate where different texts have it.
    # Written first, so that its size is known and the lines only move where it is large.
    texts = hosted.groupBy("host").agg(F.count_distinct("doc_key").alias("texts"))
    common = stored(lines.groupBy("host", "h").agg(F.count_distinct("doc_key").alias("n")).filter(F.col("n") >= min_documents)
                    .join(texts, "host").filter(F.col("n") >= min_share * F.col("texts")).select("host", "h"), "boilerplate")
    return (lines.join(common, ["host", "h"]).select(*ROW, "at", F.size(_words("line")).alias("n")).distinct()
            .groupBy(*ROW).agg(F.collect_list("at").alias("gone"), F.sum("n").alias("n_boilerplate_words")))
