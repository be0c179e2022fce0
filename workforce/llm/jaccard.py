"""Documents whose sets of word shingles overlap almost entirely.

Shingles are ordered from rare to common.  Two sets as similar as asked share
a shingle among the rarest few of each, so only those prefixes are joined, and
filters on length, position and the spread of the remaining shingles drop most
pairs before their full sets are compared.

Documents with the same set are one node.  Members of a prefix shingle's list
are first compared with the list's smallest member; only pairs that those links
leave unconnected are compared after that.  A large group of near copies thus
costs work in proportion to its size, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.components import connected_components
from workforce.llm.stored import stored
from workforce.llm.text_hash import chunks, hash_words, windows
from workforce.operators.joins import join_lookup

# Shingle frequencies are kept per slot of this many, whatever the size of the corpus.
SLOT_BITS = 17
# Parts into which the suffix filter splits sets; many, as two sets' differences cancel out inside a part.
BINS = 256
# The same in larger parts, few enough to travel with every shared shingle.
COARSE_BINS = 32
SETS = "doc long, n_shingles long, set_a long, set_b long, prefix array<long>, bins array<tinyint>, coarse array<smallint>"


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    A document's set holds its distinct runs of `words` words, A-Z read as a-z;
    a shorter text is one run.  Two documents link when their intersection is
    at least `percent` hundredths of their union.  Returns one row per input
    row: the id, n_shingles and component_id, the smallest id reachable by
    links.

    Texts that are null or without words have no shingles and no links.  Rows
    with equal ids are one document.  Rows without an id link with nothing and
    have no component.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    slots = _common_slots(rows, words)
    sets = stored(rows.mapInArrow(_sets(words, percent, slots), SETS), "shingle-prefixes")
    same = ["n_shingles", "set_a", "set_b"]
    nodes = stored(sets.filter("doc is not null and n_shingles > 0").groupBy(*same)
                   .agg(F.min(F.struct("doc", "prefix", "bins", "coarse")).alias("first")).select(*same, "first.*"), "shingle-sets")

    lists = nodes.select(F.explode("prefix").alias("token"), "doc").groupBy("token").agg(
        F.min("doc").alias("pivot"), F.max("doc").alias("last")).filter("pivot < last").drop("last")
    postings = stored(join_lookup(nodes.select("doc", "n_shingles", F.posexplode("prefix").alias("place", "token")),
                                  lists, "token", "inner"), "shared-shingles")
    traits = nodes.select("doc", "n_shingles", "bins", "coarse")

    first = postings.filter("doc > pivot").groupBy("pivot", "doc").agg(F.min("place").alias("place"))
    first = (first.join(traits, "doc").alias("y").join(traits.alias("x"), F.col("y.pivot") == F.col("x.doc"))
             .filter(_may_link(percent, F.lit(0), F.col("y.place")) & _spread_alike(percent)).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())
    links = stored(_linked(first, rows, words, percent), "links")
    rest = _linked(_unconnected(postings, traits, connected_components(links), percent), rows, words, percent)
    components = connected_components(links.union(rest)).withColumnRenamed("node", "doc")

    grouped = nodes.select(*same, "doc").join(components, "doc", "left").select(
        *same, F.coalesce("component", "doc").alias("component_id"))
    joined = sets.select("doc", *same).join(grouped, same, "left").select(
        F.col("doc").alias(id_column), "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))
    return _one_group_per_id(joined, id_column)


def _one_group_per_id(joined: DataFrame, id_column: str) -> DataFrame:
    """Rows that share an id also connect the groups of their texts."""
    several = stored(joined.groupBy(id_column).agg(F.min("component_id").alias("a"), F.max("component_id").alias("b"))
                     .filter("a < b").select("a", "b"), "shared-ids")
    if several.isEmpty():
        return joined
    edges = joined.select(F.col("component_id").alias("a"), F.col(id_column).alias("b")).union(several)
    moved = connected_components(edges).toDF("component_id", "to")
    return joined.join(moved, "component_id", "left").select(
        id_column, "n_shingles", F.coalesce("to", "component_id").alias("component_id"))


def _shingles(part: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each row."""
    found = hash_words(part["text"], lower=True)
    h, at = windows(found, words)
    cut = np.searchsorted(at, found.first)
    for row, (a, b) in enumerate(zip(found.first, found.first[1:])):
        if b - a >= words:
            yield np.unique(h[cut[row]:cut[row + 1]])
        else:  # all words as one, by the same hash
            one = type(found)(found.hash[a:b], np.zeros(b - a, np.int64), np.array([0, b - a]))
            yield windows(one, int(b - a))[0] if b > a else np.zeros(0, np.uint64)


def _common_slots(rows: DataFrame, words: int) -> np.ndarray:
    """Each slot's rank when slots are ordered by how many shingles of the corpus fall into them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in chunks(batch):
                for shingles in _shingles(part, words):
                    np.add.at(total, (shingles & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "n"])

    counts = rows.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << SLOT_BITS, np.int64)
    total[counts["slot"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    rank = np.empty(1 << SLOT_BITS, np.uint64)
    rank[np.argsort(total, kind="stable")] = np.arange(1 << SLOT_BITS, dtype=np.uint64)
    return rank


def _rare_first(shingles: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Shingles renamed one to one, so that their natural order runs from rare slots to common ones."""
    rank = slots[(shingles & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)]
    return np.sort((rank << np.uint64(64 - SLOT_BITS)) | (shingles >> np.uint64(SLOT_BITS)))


def _sets(words: int, percent: int, slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                size, a, b, prefix, bins, coarse = [], [], [], [], [], []
                for shingles in _shingles(part, words):
                    n, named = len(shingles), _rare_first(shingles, slots)
                    size.append(n)
                    a.append(int(shingles.sum(dtype=np.uint64)) - (1 << 63))
                    b.append(int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)) - (1 << 63))
                    prefix.append(named[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
                    spread = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=BINS)
                    bins.append(np.minimum(spread, 127).astype(np.int8))
                    coarse.append(np.minimum(spread.reshape(COARSE_BINS, -1).sum(axis=1), 32767).astype(np.int16))
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], *(pa.array(x, pa.int64()) for x in (size, a, b)), pa.array(prefix, pa.list_(pa.int64())),
                     pa.array(bins, pa.list_(pa.int8())), pa.array(coarse, pa.list_(pa.int16()))],
                    ["doc", "n_shingles", "set_a", "set_b", "prefix", "bins", "coarse"])
    return run


def _members(texts: DataFrame, words: int, name: str) -> DataFrame:
    """The full set of each row in place of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = pa.array([x.tobytes() for x in _shingles(part, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), sets], [*others, name])

    others = [c for c in texts.columns if c != "text"]
    return texts.mapInArrow(run, ", ".join([*(f"{c} long" for c in others), f"{name} binary"]))


def _may_link(percent: int, x_place: Column, y_place: Column) -> Column:
    """Length and positional filters on two sets x and y that share a shingle at these places."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    left = F.least(n - x_place, m - y_place)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (left >= _least_shared(percent))


def _spread_alike(percent: int, parts: str = "bins") -> Column:
    """Suffix filter: sets split at the same hashes differ in at least as many members as their parts do in size."""
    apart = F.aggregate(F.zip_with(f"x.{parts}", f"y.{parts}", lambda p, q: F.abs(p.cast("int") - q.cast("int"))), F.lit(0), lambda s, d: s + d)
    return apart <= F.col("x.n_shingles") + F.col("y.n_shingles") - 2 * _least_shared(percent)


def _least_shared(percent: int) -> Column:
    """The smallest intersection with which x and y link."""
    return F.ceil((F.col("x.n_shingles") + F.col("y.n_shingles")) * percent / (100 + percent))


def _unconnected(postings: DataFrame, traits: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix shingle, may link, and aren't in one component yet.

    Lists whose members are all connected to their smallest are done.  In the
    others, members of the largest component are never paired with each other.
    Texts of one kind share shingles without being alike, and ever more of them in
    a larger corpus.  So the suffix filter already holds while lists are joined,
    on large parts; small parts are only fetched once a pair is known.
    """
    components = stored(components, "first-components")
    of = lambda name: components.toDF(name, f"{name}_component")
    marked = join_lookup(join_lookup(postings, of("doc"), "doc"), of("pivot"), "pivot").select(
        "token", "doc", "n_shingles", "place", F.coalesce("doc_component", "doc").alias("component"),
        F.coalesce("pivot_component", "pivot").alias("pivot_component"))
    undone = marked.filter("component != pivot_component").select("token").distinct()
    lists = stored(join_lookup(join_lookup(marked, undone, "token", "inner"), traits.select("doc", "coarse"), "doc", "inner"), "open-lists")
    main = (lists.groupBy("token", "component").count().groupBy("token")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    outside = lists.join(main, "token").filter("component != main")
    pairs = (outside.alias("x").join(lists.alias("y"), F.col("x.token") == F.col("y.token"))
             .filter((F.col("x.component") != F.col("y.component")) & _may_link(percent, F.col("x.place"), F.col("y.place"))
                     & _spread_alike(percent, "coarse"))
             .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())
    return (pairs.join(traits.alias("x"), F.col("a") == F.col("x.doc")).join(traits.alias("y"), F.col("b") == F.col("y.doc"))
            .filter(_spread_alike(percent)).select("a", "b"))


def _linked(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Sets are made anew from the texts of just these documents; b's moves to a's.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                link.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(link, pa.bool_()))

    pairs = stored(pairs, "candidate-pairs")
    firsts = _members(join_lookup(rows, pairs.select(F.col("a").alias("doc")).distinct(), "doc", "inner").withColumnRenamed("doc", "a"), words, "x")
    seconds = _members(join_lookup(rows, pairs.select(F.col("b").alias("doc"), "a"), "doc", "inner").withColumnRenamed("doc", "b"), words, "y")
    return seconds.join(firsts, "a").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()
