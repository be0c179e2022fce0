"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Scores are exact inner products of whole numbers, found without multiplying.
For every eight dimensions, an anchor has a table of the sums of all 256
subsets of its components.  A candidate is kept as bit planes, so the bits that
eight of its components have in one plane are a byte that indexes this table.
The sums of the planes, each shifted by its place, add up to the product.

Anchors meet all rows block by block: blocks are dealt by a hash of the id, so
neither a large label nor copies of a vector gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.stored import stored
from workforce.llm.vectors import matrix, whole_vectors

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 2048
# Anchors whose tables are looked up together.
TABLE_ANCHORS = 64


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    A row's score is its inner product with the anchor, after components are
    multiplied by 256 and rounded down.  Higher scores come first, equal ones by
    id.  An anchor's positives are its first `positives` other rows of the same
    label.  For each, the first `negatives` rows of other labels count whose
    scores lie between `least` and `most` hundredths of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Positives without such a negative have no row.

    Rows without an id, a label or a usable vector take no part (see
    `whole_vectors`).  Of rows with equal ids, the one with the smallest label
    and vector counts.
    """
    if not 0 <= least <= most:
        raise ValueError("least must lie between 0 and most")
    rows = stored(_one_per_id(vectors, id_column, label_column, vector_column), "labelled-vectors")
    asked = stored(rows.join(anchors.select(F.col(id_column).cast("long").alias("id")), "id", "left_semi"), "anchors")

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = (_meet(rows, asked, _best_of_label(positives), "anchor long, id long, score long")
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives))
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("near"))
    near = near.select("id", F.col("near.id").alias("positives"), F.col("near.score").alias("scores"))

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _meet(rows, stored(asked.join(near, "id"), "anchors-with-positives"), _best_of_others(negatives, least, most),
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _one_per_id(vectors: DataFrame, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    rows = whole_vectors(vectors, vector_column, F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"))
    return (rows.filter("id is not null and label is not null").groupBy("id")
            .agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"))


def _meet(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`search` of every block of rows with every block of anchors."""
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks, parts = (-(-max(df.count(), 1) // size) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    left = rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    right = anchors.withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, schema)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and every set of them: the sum of each anchor's components in that set."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups, 8, len(anchors)), anchors.dtype)
    parts.reshape(groups * 8, -1)[: anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit: 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def bit_planes(x: np.ndarray) -> np.ndarray:
    """The bits of all components by their place, sign first, eight dimensions to a byte: planes, groups, rows."""
    places = range(int(np.abs(x).max(initial=0)).bit_length(), -1, -1)
    return np.stack([np.packbits((x >> place & 1).astype(np.uint8), axis=1, bitorder="little").T for place in places])


def products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner product of every row with every anchor: one row per anchor."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for place, plane in enumerate(planes):
        total <<= 1
        for table, byte in zip(sums, plane):
            total += table[byte]
        if place == 0:  # in two's complement, the sign's place counts negative
            np.negative(total, out=total)
    return np.ascontiguousarray(total.T)


def _scored(block: pa.Table, anchors: pa.Table, same_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's place, with the ids of the rows that have its label, or another, and their scores."""
    if not block.num_rows or not anchors.num_rows:
        return
    block = block.sort_by("id")
    ids, labels, x = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["x"])
    of_anchors, a = anchors["label"].to_numpy(), matrix(anchors["x"])
    longest = [np.sqrt((v.astype(float) ** 2).sum(axis=1).max()) for v in (x, a)]
    a = a.astype(np.int32 if longest[0] * longest[1] < 2 ** 30 else np.int64)
    planes = bit_planes(x)
    for label in np.unique(of_anchors):
        rows = np.flatnonzero((labels == label) == same_label)
        places, kept = np.flatnonzero(of_anchors == label), planes[:, :, rows]
        for start in range(0, len(places), TABLE_ANCHORS):
            some = places[start:start + TABLE_ANCHORS]
            for place, scores in zip(some, products(subset_sums(a[some]), kept)):
                yield place, ids[rows], scores.astype(np.int64)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first; equal ones in order."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return enough[np.argsort(-scores[enough], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def _columns(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _best_of_label(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        names, found = anchors["id"].to_numpy(), []
        for place, ids, scores in _scored(block, anchors, same_label=True):
            other = ids != names[place]
            ids, scores = ids[other], scores[other]
            best = _first(scores, k)
            found.append((np.repeat(names[place], len(best)), ids[best], scores[best]))
        return _columns(found, ["anchor", "id", "score"])
    return run


def _best_of_others(k: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        names, positives, of_positives = anchors["id"].to_numpy(), anchors["positives"].to_pylist(), anchors["scores"].to_pylist()
        found = []
        for place, ids, scores in _scored(block, anchors, same_label=False):
            for positive, score in zip(positives[place], of_positives[place]):
                within = np.flatnonzero((scores >= -(-least * score // 100)) & (scores <= most * score // 100))
                best = within[_first(scores[within], k)]
                same = lambda value: np.repeat(np.int64(value), len(best))
                found.append((same(names[place]), same(positive), ids[best], same(score), scores[best]))
        return _columns(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return run
