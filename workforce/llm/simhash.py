"""Near copies by SimHash fingerprints, found by walking a binary trie against itself.

A fingerprint is a path through a trie with one level per bit.  Pairs of nodes
descend together and count the bits in which their paths differ; a pair is
dropped once it has more than its error budget.

The budget is split: of two halves, either the first has at most half of the
errors or the second has fewer than that.  So the trie is walked twice, once
with each half on top, and most pairs are dropped near the root.  The topmost
levels are walked by Spark, which sends every pair of subtrees to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from workforce.llm.components import connected_components
from workforce.llm.stored import stored
from workforce.operators.joins import join_lookup

BITS = 64
SEED = 42
# Fingerprints in a subtree that one task walks, on average.
SUBTREE = 1 << 16
# Node pairs that are advanced together.
FRONT = 1 << 20

# A-Z as a-z, white space as a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
_SHINGLES = 1 << 16
_BYTE_PLACES = np.arange(0, 2048, 256)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash_groups(docs: DataFrame, words: int = 4, errors: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of each document, and the group of near copies that it belongs to.

    A text's shingles are its runs of `words` words, A-Z read as a-z, with
    repeats; a shorter text is one run.  A bit of the fingerprint is set if it
    is set in the hashes of over half of them.  Documents link when their
    fingerprints differ in at most `errors` bits.  Returns one row per input
    row: the id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest id reachable by links.

    Texts that are null or without words have the fingerprint zero and link by
    it like others.  Rows without an id link with nothing and have no
    component.  Rows that repeat an id are documents of their own.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").cast("binary").alias("text"))
    prints = stored(rows.mapInArrow(_fingerprints(words), "doc long, print long"), "fingerprints")
    known = stored(prints.filter("doc is not null").groupBy("print").agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "distinct-fingerprints")

    reach = connected_components(close_fingerprints(known.select("print"), errors)).toDF("print", "root")
    linked = stored(known.join(reach, "print"), "linked-fingerprints")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    alone = known.filter("first < last").join(reach, "print", "left_anti").select("print", F.col("first").alias("component_id"))
    groups = linked.select("print", "root").join(least, "root").select("print", "component_id").union(alone)
    return join_lookup(prints, groups, "print").select(
        F.col("doc").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))


def close_fingerprints(prints: DataFrame, errors: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `errors` bits of each other, though not each pair."""
    levels = max(4, (prints.count() // SUBTREE).bit_length())
    walks = [(0, errors // 2)] + [(1, errors - errors // 2 - 1)] * (errors > 0)
    turned = lambda half: F.expr("shiftleft(print, 32) | shiftrightunsigned(print, 32)") if half else F.col("print")
    links = []
    for half, top_errors in walks:
        flips = [sum(1 << b for b in bits) for n in range(top_errors + 1) for bits in combinations(range(levels), n)]
        own = F.shiftrightunsigned("path", BITS - levels).cast("int")
        pairs = (prints.select(turned(half).alias("path")).withColumn("own", own)
                 .select("path", "own", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
                 .select("path", F.least("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("left"),
                         F.greatest("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("right")))
        found = pairs.groupBy("left", "right").applyInArrow(_walk(levels, top_errors, errors), "a long, b long")
        links.append(found.select(*(F.expr(f"shiftleft({c}, 32) | shiftrightunsigned({c}, 32)").alias(c) if half else F.col(c) for c in "ab")))
    return links[0] if len(links) == 1 else links[0].union(links[1])


def fingerprint(text: bytes | None, words: int) -> int:
    line = _single_spaced(text or b"")
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    begins, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    size = min(words, len(ends))
    begins, ends = begins[: len(ends) - size + 1], ends[size - 1:]
    counts = np.zeros((8, 256), np.int64)
    for start in range(0, len(begins), _SHINGLES):  # a very long text in parts
        a, b = (x[start:start + _SHINGLES].tolist() for x in (begins, ends))
        hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, map(slice, a, b)), repeat(SEED)), "<u8", len(a))
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    often = (counts @ _BYTE_BITS).ravel() * 2 > len(begins)
    return int(np.packbits(often, bitorder="little").view("<i8")[0])


def _single_spaced(text: bytes) -> bytes:
    """The words with A-Z read as a-z and one space between them."""
    data = np.frombuffer(text.translate(_PLAIN), np.uint8)
    word = data != 32
    return data[word | np.append(word[1:], False)].tobytes().lstrip()


def _fingerprints(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text.as_py(), words) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc"], prints], ["doc", "print"])
    return run


def _walk(levels: int, top_errors: int, errors: int) -> Callable[[pa.Table], pa.Table]:
    """Links between two subtrees, or within one, that hang `levels` below the root.

    Fingerprints one bit apart are joined first.  Where two nodes' fingerprints
    all belong together already, their pair is dropped, so a dense cluster is
    not compared pair by pair.
    """
    def run(group: pa.Table) -> pa.Table:
        paths = np.sort(group["path"].to_numpy().view(np.uint64))
        top = paths >> np.uint64(BITS - levels)
        cut = int(np.searchsorted(top, top[-1])) if len(paths) else 0
        left, right = group["left"][0].as_py(), group["right"][0].as_py()
        sides = [(0, len(paths))] if left == right else [(0, cut), (cut, len(paths))]
        if any(a == b for a, b in sides):  # one of the subtrees is empty
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        trie, apart = Trie(paths, levels), int(left ^ right).bit_count()
        near = [trie.close(side, side, 0, min(top_errors, 1), min(errors, 1)) for side in sides]
        across = near[:1] if left == right else [trie.close(*sides, apart, min(top_errors, 1), min(errors, 1))]
        known = smallest_reachable(len(paths), *np.concatenate([*near, *across], axis=1))
        across.append(trie.close(sides[0], sides[-1], apart, top_errors, errors, known))
        root = smallest_reachable(len(paths), *np.concatenate(across, axis=1))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": paths[moved].view(np.int64), "b": paths[root[moved]].view(np.int64)})
    return run


class Trie:
    """Sorted distinct paths; a node is the range of paths that begin alike."""

    def __init__(self, paths: np.ndarray, level: int):
        self.paths, self.level, self.ones = paths, level, {}

    def _ones_before(self, level: int) -> np.ndarray:
        """How many paths before each place turn right at this level."""
        if level not in self.ones:
            turns = (self.paths >> np.uint64(BITS - 1 - level) & np.uint64(1)).astype(np.int64)
            self.ones[level] = np.concatenate([[0], np.cumsum(turns)])
        return self.ones[level]

    def close(self, x: tuple[int, int], y: tuple[int, int], apart: int, top_errors: int, errors: int,
              known: np.ndarray | None = None) -> np.ndarray:
        """Places of paths below x and below y that differ in at most `errors` bits, `top_errors` in the upper half.

        x is y or lies before it, and `apart` bits differ above them.  Pairs with one entry in `known` are left out.
        """
        changes = None if known is None else np.concatenate([[0], np.cumsum(known[1:] != known[:-1])])
        found, waiting = [np.zeros((2, 0), np.int64)], [(self.level, np.array([*x, *y, apart])[:, None])]
        while waiting:
            level, pairs = waiting.pop()
            if pairs.shape[1] > FRONT:
                half = pairs.shape[1] // 2
                waiting += [(level, pairs[:, :half]), (level, pairs[:, half:])]
                continue
            a, a_end, b, b_end, wrong = pairs
            keep = (wrong <= (top_errors if level <= BITS // 2 else errors)) & ((a != b) | (a_end - a > 1))
            if changes is not None:
                keep &= (known[a] != known[b]) | (changes[a_end - 1] != changes[a]) | (changes[b_end - 1] != changes[b])
            single = keep & (a_end - a == 1) & (b_end - b == 1)
            found.append(self._checked(a[single], b[single], top_errors, errors))
            a, a_end, b, b_end, wrong = pairs[:, keep & ~single]
            if len(a):
                ones = self._ones_before(level)
                a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
                below = np.concatenate([np.stack(pair) for pair in (
                    (a, a_cut, b, b_cut, wrong), (a_cut, a_end, b_cut, b_end, wrong),
                    (a, a_cut, b_cut, b_end, wrong + 1), (a_cut, a_end, b, b_cut, wrong + 1))], axis=1)
                waiting.append((level + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[0] <= below[2])]))
        return np.concatenate(found, axis=1)

    def _checked(self, a: np.ndarray, b: np.ndarray, top_errors: int, errors: int) -> np.ndarray:
        differ = self.paths[a] ^ self.paths[b]
        good = (np.bitwise_count(differ) <= errors) & (np.bitwise_count(differ >> np.uint64(BITS // 2)) <= top_errors)
        return np.stack([a[good], b[good]])


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest that it reaches by the links a - b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after
