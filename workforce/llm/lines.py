"""Removal of runs of lines that an earlier document, or the same one, already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.rows import ROW, addressed
from workforce.llm.stored import stored


def remove_repeated_lines(docs: DataFrame, size: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every line covered by a repeated window of `size` lines, except where the window first stands.

    Windows overlap, run over the lines that aren't blank, and compare lines
    without outer white space.  The first place is the one with the smallest
    id, then the earliest line.  Inside one document a repeat counts only where
    it doesn't overlap the first place.  Returns the input's columns with the
    text changed, and n_lines and n_removed_lines.

    Null texts stay null; texts with fewer than `size` filled lines stay as
    they are, as do blank lines.  Rows without an id come last.  Rows with
    equal ids and texts are treated alike.
    """
    rows = addressed(docs, id_column, text_column)
    filled = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(F.translate(line, "\t\r\f\v", "    ")).alias("line"))),
                      lambda x: x["line"] != "")
    windows = stored(
        rows.select(*ROW, filled.alias("filled")).filter(F.size("filled") >= size)
        .select(*ROW, "filled", F.explode(F.sequence(F.lit(1), F.size("filled") - size + 1)).alias("nth"))
        .select(*ROW, "nth", F.slice("filled", F.col("nth"), size).alias("run"))
        .select(*ROW, "nth", F.xxhash64("run.line").alias("h"), F.xxhash64(F.lit(1), "run.line").alias("g"),
                F.col("run.at").alias("lines")), "line-windows")
    place = F.struct(*ROW, "nth")
    repeated = (windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .filter("first < last").drop("last"))
    same = (F.col("first.doc_order") == F.col("doc_order")) & (F.col("first.doc_key") == F.col("doc_key"))
    covered = (
        windows.join(repeated, ["h", "g"]).filter(~same | (F.col("nth") >= F.col("first.nth") + size))
        .groupBy(*ROW).agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("gone")))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.element_at(lines, i + 1)), "\n"))
    return rows.join(covered, ROW, "left").select(
        F.size(lines).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed_lines"),
        F.col("doc").withField(f"`{text_column}`", text).alias("doc")).select("doc.*", *_new(docs, "n_lines", "n_removed_lines"))


def _new(docs: DataFrame, *names: str) -> list[str]:
    """Added columns give way to the input's own of the same name."""
    return [n for n in names if n.lower() not in {c.lower() for c in docs.columns}]
