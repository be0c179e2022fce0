"""Sampling documents so that their tokens meet target shares of sources, languages and topics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.rows import ROW, addressed
from workforce.llm.stored import stored
from workforce.llm.text_hash import chunks, hash_words

WIDTH = 64  # word slots that make up a document's profile
OTHER = "(other)"


def tempered(counts: dict[str, float], power: float) -> dict[str, float]:
    """Shares in proportion to counts raised to a power: under 1 lifts small groups at the cost of large ones."""
    raised = {k: n ** power for k, n in counts.items()}
    total = sum(raised.values())
    return {k: n / total for k, n in raised.items()}


def rake(cells: dict[tuple[str, ...], float], targets: list[dict[str, float]], rounds: int = 200) -> dict[tuple[str, ...], float]:
    """Factors per cell that bring the weight's margins to the targets, by iterative proportional fitting.

    A target of a value that no cell has is shared out among the others.
    """
    keys = list(cells)
    weight = np.array([cells[k] for k in keys], float)
    margins = []
    for i, target in enumerate(targets):
        values = sorted({k[i] for k in keys if cells[k] > 0})
        share = np.array([target.get(v, 0.0) for v in values])
        number = {v: n for n, v in enumerate(values)}
        if share.sum() > 0:
            margins.append((np.array([number.get(k[i], 0) for k in keys]), share / share.sum() * weight.sum()))
    fitted = weight.copy()
    for _ in range(rounds):
        moved = 0.0
        for of, wanted in margins:
            sums = np.bincount(of, fitted, len(wanted))
            factor = np.divide(wanted, sums, out=np.zeros(len(wanted)), where=sums > 0)
            moved = max(moved, float(np.abs(sums - wanted).max(initial=0)))
            fitted *= factor[of]
        if moved <= 1e-9 * weight.sum():
            break
    return {k: float(f / w) if w > 0 else 0.0 for k, f, w in zip(keys, fitted, weight)}


def keep_rates(cells: dict[tuple[str, ...], float], factors: dict[tuple[str, ...], float], budget: float) -> dict[tuple[str, ...], float]:
    """Sampling probability per cell: in proportion to its factor, at most 1, and `budget` tokens together."""
    low, high = 0.0, 1.0
    kept = lambda scale: sum(w * min(1.0, scale * factors[k]) for k, w in cells.items())
    reachable = sum(w for k, w in cells.items() if factors[k] > 0)
    while kept(high) < min(budget, reachable * (1 - 1e-9)):
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if kept(middle) < budget else (low, middle)
    return {k: min(1.0, high * factors[k]) for k in cells}


def sample_to_targets(docs: DataFrame, share: float = 0.5, power: float = 0.7, topics: int = 8, targets: dict[str, dict[str, float]] | None = None,
                      seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                      language_column: str = "lang") -> DataFrame:
    """A sample of the documents whose tokens follow target shares of source, language and topic.

    share: part of all tokens to keep.  targets: shares by value for "source",
    "language" and "topic"; where one isn't given, the corpus's own shares
    raised to `power`.  A value that a given target doesn't name gets nothing.
    Topics are groups of documents with similar words, named "0", "1" and so on.

    Returns the input's columns of the sampled documents, and topic, n_tokens
    (words) and keep_rate, the probability the document was sampled with.  The
    same row is always sampled alike.  Documents without words are never sampled.
    Null sources and languages are values of their own.
    """
    rows = addressed(docs, id_column, text_column)
    named = lambda c: F.coalesce(F.col(f"doc.`{c}`").cast("string"), F.lit(OTHER))
    profiles = stored(rows.select(*ROW, named(source_column).alias("source"), named(language_column).alias("language"), "text")
                      .mapInArrow(_profiles, "doc_order long, doc_key long, source string, language string, n_tokens long, profile array<float>"), "profiles")
    known = profiles.filter("n_tokens > 0")
    placed = known.mapInArrow(_assign(_centres(known, topics)), "doc_order long, doc_key long, source string, language string, n_tokens long, topic string")
    placed = stored(placed.distinct(), "topics")

    groups = ["source", "language", "topic"]
    # One number per combination of source, language and topic; documents stay where they are.
    cells = {tuple(r[g] for g in groups): float(r["n"]) for r in placed.groupBy(*groups).agg(F.sum("n_tokens").alias("n")).collect()}
    wanted = []
    for i, group in enumerate(groups):
        counts: dict[str, float] = {}
        for key, n in cells.items():
            counts[key[i]] = counts.get(key[i], 0.0) + n
        wanted.append((targets or {}).get(group) or tempered(counts, power))
    rates = keep_rates(cells, rake(cells, wanted), share * sum(cells.values()))
    chance = (F.pmod(F.xxhash64(F.lit(seed), *ROW), F.lit(1 << 40)) / float(1 << 40)).cast("double")
    # Written as a table, so that Spark joins it by its size: there may be a source per web site.
    columns = [*(pa.array([k[i] for k in rates], pa.string()) for i in range(3)), pa.array(rates.values(), pa.float64())]
    rate = stored(docs.sparkSession.createDataFrame(pa.table(columns, names=[*groups, "keep_rate"])), "keep-rates")
    chosen = placed.join(rate, groups).filter(chance < F.col("keep_rate")).drop("source", "language")
    own = {c.lower() for c in docs.columns}
    return rows.drop("text").join(chosen, ROW).select("doc.*", *(c for c in ("topic", "n_tokens", "keep_rate") if c not in own))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How a document's words spread over slots, as square roots of shares, so that all have length one."""
    for batch in batches:
        for part in chunks(batch):
            words = hash_words(part["text"], lower=True)
            slot = words.row * WIDTH + (words.hash & np.uint64(WIDTH - 1)).astype(np.int64)
            count = np.bincount(slot, minlength=part.num_rows * WIDTH).reshape(-1, WIDTH)
            total = count.sum(axis=1)
            profile = np.sqrt(count / np.maximum(total, 1)[:, None]).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * WIDTH), pa.array(profile.ravel()))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in (*ROW, "source", "language")), pa.array(total, pa.int64()), lists],
                                             [*ROW, "source", "language", "n_tokens", "profile"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(-1, WIDTH)


def _centres(profiles: DataFrame, topics: int, rounds: int = 6) -> np.ndarray:
    """Centres of `topics` groups by spherical k-means over all profiles; only sums per group leave the tasks."""
    first = profiles.select("profile", *ROW).orderBy(F.xxhash64(*ROW), *ROW).limit(50 * topics).toPandas()["profile"]
    if not len(first):
        return np.zeros((1, WIDTH))
    pool = np.stack(first.to_list()).astype(float)
    centres = pool[:1]
    while len(centres) < min(topics, len(pool)):  # each next centre is the profile least like those chosen
        centres = np.vstack([centres, pool[(pool @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(centres)
            for batch in batches:
                x = _matrix(batch)
                np.add.at(total, (x @ centres.T).argmax(axis=1), x)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

        found = profiles.select("profile").mapInArrow(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
        total = np.zeros(centres.size)
        for r in found:
            total[r["place"]] = r["value"]
        total = total.reshape(centres.shape)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 0, total / np.maximum(length, 1e-12), centres).round(9)  # so that the order of sums doesn't matter
    return centres


def _assign(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = (_matrix(batch) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(topic.astype(str).tolist(), pa.string())], [*batch.schema.names[:5], "topic"])
    return run
