"""Job titles that are misspelt versions of agreed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.operators.joins import join_lookup

# Titles shorter than this may differ in one character, others in two.
LONG_TITLE = 12


def match_titles(titles: DataFrame, agreed: DataFrame) -> DataFrame:
    """The agreed title that each distinct title stands for.

    Both tables have a column `title`; nulls are left out.  An edit inserts,
    removes or replaces one character.  An agreed title matches within two
    edits, or within one if it has fewer than 12 characters; the one with the
    fewest edits counts, and among those the first in order.

    Two titles within two edits have a spelling in common once up to two
    letters are left out of each.  So titles are joined on such spellings, and
    only those that share one are compared.

    Returns title, employees (how many rows have it), matched_title and edits,
    both null without a match.
    """
    counted = titles.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("employees"))
    index = agreed.where(F.col("title").isNotNull()).select(F.col("title").alias("matched_title")).distinct()
    index = index.select("matched_title", F.explode(spellings(F.col("matched_title"))).alias("spelling"))
    spelt = counted.select("title", F.explode(spellings(F.col("title"))).alias("spelling"))
    edits = F.levenshtein("title", "matched_title")
    close = (join_lookup(spelt, index, "spelling", "inner").select("title", "matched_title", edits.alias("edits"))
             .where(F.col("edits") <= F.when(F.char_length("matched_title") < LONG_TITLE, 1).otherwise(2)))
    best = close.groupBy("title").agg(F.min(F.struct("edits", "matched_title")).alias("best"))
    return counted.join(best, "title", "left").select("title", "employees", "best.matched_title", "best.edits")


def spellings(text: Column) -> Column:
    """The text, and what is left of it without any one or two of its characters."""
    once = _shortened(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _shortened))))


def _shortened(text: Column) -> Column:
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
