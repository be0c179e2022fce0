"""Nearest neighbours by inner product through binary codes and an index on their parts.

A rotation learned from a sample turns vectors into binary codes.  The codes
are cut into parts of sixteen bits, each with an index of its own.  Two codes
within r bits of each other agree within r // parts bits on one part at least,
so probing every index that far finds all codes in that radius.  The found
vectors are then ranked by their exact inner products.

The radius is set from the sample so that it holds nearly all true neighbours.
Vectors and queries are spread evenly over blocks by a hash of their ids, so
neither copies of a vector nor dense clusters gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_BITS = 16
BLOCK_ROWS = 8192
QUERY_ROWS = 4096


class Codes:
    """Binary codes learned by iterative quantisation: principal directions, then the rotation that loses least."""

    def __init__(self, sample: np.ndarray, norm: float, neighbours: int, reach: float = 0.98, seed: int = 5):
        self.norm = norm
        lifted = self.lift(sample)
        size = lifted.shape[1]
        _, directions = np.linalg.eigh(lifted.T @ lifted)
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
        projected = lifted @ directions
        for _ in range(30):
            u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (u @ v).T
        self.turn = directions @ rotation
        self.parts = -(-size // PART_BITS)
        self.radius = self._radius(sample, neighbours, reach)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """One more dimension gives all vectors the same length, so that the largest product is the smallest angle."""
        rest = np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of 16-bit parts per vector."""
        lifted = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self.lift(vectors)
        bits = np.zeros((len(vectors), self.parts * PART_BITS), bool)
        bits[:, : self.turn.shape[1]] = lifted @ self.turn >= 0
        return np.packbits(bits, axis=1).view(np.uint16)

    def _radius(self, sample: np.ndarray, neighbours: int, reach: float) -> int:
        """Bits within which `reach` of the sample's true neighbours lie."""
        queries = sample[:: max(1, len(sample) // 300)]
        products = queries @ sample.T
        nearest = np.argsort(-products, axis=1)[:, 1 : neighbours + 1]
        apart = np.bitwise_count(self.encode(queries, query=True)[:, None] ^ self.encode(sample)[nearest]).sum(axis=2, dtype=int)
        return int(np.quantile(apart, reach)) if apart.size else self.parts * PART_BITS


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 20_000,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product with each query: query_id, rank, vec_id and score.

    Products are taken in double precision.  Equal scores go to the smaller id.
    A query never returns rows that bear its own id.  The codes are learned from
    at most `sample_rows` rows, chosen by a hash of the id; every row is indexed.

    Vectors take no part if they or their ids are null, if they are zero, hold
    null or non-finite components, or differ in length from most others.
    Repeated rows count once.
    """
    rows, asked = (_usable(df, id_column, vector_column) for df in (vectors, queries))
    stats = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.mode(F.size("vector"))).first()
    empty = asked.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not stats[0]:
        return empty
    rows, asked = (df.filter(F.size("vector") == stats[2]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    codes = Codes(_matrix(sample), float(np.sqrt(stats[1])), k)

    blocks, groups = -(-stats[0] // BLOCK_ROWS), -(-max(asked.count(), 1) // QUERY_ROWS)
    key, every = F.xxhash64("id", "vector"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", F.pmod(key, F.lit(blocks)).cast("int")).withColumn("part", every(groups))
    right = asked.withColumn("key", key).withColumn("part", F.pmod(key, F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _search(codes, k), "query_id long, query_key long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.forall("vector", good) & F.exists("vector", lambda x: x != 0)).distinct())


def _matrix(cells: pa.ListArray) -> np.ndarray:
    return cells.flatten().to_numpy().reshape(len(cells), -1)


def _search(codes: Codes, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if block.num_rows and asked.num_rows:
            ids, vectors = block["id"].to_numpy(), _matrix(block["vector"].combine_chunks())
            queries = _matrix(asked["vector"].combine_chunks())
            index = _Index(codes.encode(vectors))
            for query_id, key, query, code in zip(asked["id"].to_pylist(), asked["key"].to_pylist(), queries, codes.encode(queries, query=True)):
                near = index.within(code, codes.radius, k + 1)
                near = near[ids[near] != query_id]
                scores = (vectors[near] * query).sum(axis=1)  # summed alike for equal vectors
                best = np.lexsort((ids[near], -scores))[:k]
                for column, values in zip(out, ([query_id] * len(best), [key] * len(best), ids[near][best], scores[best])):
                    column.extend(values)
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "query_key", "vec_id", "score"), out, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))})
    return run


class _Index:
    """For every part of the codes: which rows have which value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, counts = np.unique(part, return_counts=True)
            self.parts.append((values, counts, order))

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows within `radius` bits of the code; further ones too until `least` are found."""
        while True:
            seen = np.zeros(len(self.codes), bool)
            for (values, counts, order), own in zip(self.parts, code):
                seen[order[np.repeat(np.bitwise_count(values ^ own) <= radius // len(self.parts), counts)]] = True
            rows = np.flatnonzero(seen)
            rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=int) <= radius]
            if len(rows) >= min(least, len(self.codes)) or radius >= self.codes.shape[1] * PART_BITS:
                return rows
            radius += len(self.parts)
