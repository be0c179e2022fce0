"""Removal of word passages that already stand in an earlier document.

Each document is cut into non-overlapping reference blocks half a window long,
so every full window covers one whole block of its text.  The blocks are
matched against every rolling run of words of the same length.  Where a block
is found in another document, the match is extended over the windows around it,
and the longest runs of windows that an earlier document also has are removed.

Words travel between tasks as hashes packed by hash range, never as pairs of
documents, so the volume stays in proportion to the input however often a
passage repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.text_hash import Words, chunks, hash_words, mix, windows

# Packed hashes that one reducing call holds, on average; there are 32 ranges at least, to keep a cluster busy.
ENTRIES_PER_RANGE = 8_000_000
LAST_ID = 2**63 - 1
PACKED = "range long, ids binary, keys binary, counts binary, hashes binary, checks binary, starts binary"
FOUND = "doc_order long, doc_key long, found binary"


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    A window is `window` consecutive words of one document, judged on the
    input.  Returns one row per input row: the id, n_words, n_removed,
    kept_text (the kept words joined by one space) and kept_sha256.

    Null and empty texts have no words.  Rows without an id come after all
    others and do not affect each other; rows with equal ids do not either.
    Texts shorter than a window are kept whole.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    block = window // 2
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("doc_order"),
        F.xxhash64(text_column).alias("doc_key"), F.col(text_column).cast("string").alias("text"))
    letters = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (letters // 6 // ENTRIES_PER_RANGE).bit_length())
    # Both later passes read the same columns of this one exchange, so that Spark writes it once.
    placed = rows.repartition("doc_order", "doc_key")

    anchors = _by_document(
        rows.mapInArrow(_probe(block, bits), PACKED)
        .groupBy("range").applyInArrow(_shared_blocks, FOUND))
    repeated = _by_document(
        placed.join(anchors, ["doc_order", "doc_key"]).select("doc_order", "doc_key", "text", "found")
        .mapInArrow(_extend(block, window, bits), PACKED)
        .groupBy("range").applyInArrow(_later_windows, FOUND))
    return (placed.join(repeated, ["doc_order", "doc_key"], "left").select("doc_order", "text", "found")
            .mapInArrow(_keep(window), "doc_order long, n_words long, n_removed long, kept_text string, kept_sha256 string")
            .select(F.nullif("doc_order", F.lit(LAST_ID)).alias(id_column), "n_words", "n_removed", "kept_text", "kept_sha256"))


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_order", "doc_key").agg(F.collect_list("found").alias("found"))


def _pack(words: dict[str, np.ndarray], doc: np.ndarray, ids: np.ndarray, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row per hash range; entries are in document order, so each document's are one run."""
    part = (words["hashes"] >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    order = np.argsort(part, kind="stable")
    part, doc = part[order], doc[order]
    runs = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1) | np.diff(doc, prepend=-1))
    counts = np.diff(np.append(runs, len(doc))).astype(np.uint32)
    cut = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
    run_cut = np.searchsorted(runs, cut)

    def cells(values: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(at, np.append(at[1:], len(values)))], pa.binary())

    empty = np.zeros(0, np.uint32)
    columns = {"range": pa.array(part[cut].astype(np.int64)), "ids": cells(ids[doc[runs]], run_cut),
               "keys": cells(keys[doc[runs]], run_cut), "counts": cells(counts, run_cut),
               "hashes": cells(words["hashes"][order] if "starts" in words else words["short"][order], cut)}
    for name in ("checks", "starts"):
        columns[name] = cells(words[name][order], cut) if name in words else cells(empty, np.zeros(len(cut), np.int64))
    return pa.RecordBatch.from_pydict(columns)


def _direct(doc: np.ndarray, values: np.ndarray, ids: np.ndarray, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """Findings that need no other task: one row per document, with a negative range that also tells copies apart."""
    runs = np.flatnonzero(np.diff(doc, prepend=-1))
    at, none = doc[runs], [b""] * len(runs)
    spread = (mix((keys[at] ^ ids[at]).view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    return pa.RecordBatch.from_pydict({
        "range": pa.array(-1 - spread), "ids": pa.array([x.tobytes() for x in ids[at]], pa.binary()),
        "keys": pa.array([x.tobytes() for x in keys[at]], pa.binary()), "counts": pa.array(none, pa.binary()),
        "hashes": pa.array([x.tobytes() for x in np.split(values, runs[1:])] if len(runs) else [], pa.binary()),
        "checks": pa.array(none, pa.binary()), "starts": pa.array(none, pa.binary())})


def _unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, ...]:
    join = lambda name, dtype: np.frombuffer(b"".join(table[name].to_pylist()), dtype)
    counts = join("counts", np.uint32)
    return (join("ids", np.int64), join("keys", np.int64), np.repeat(np.arange(len(counts)), counts),
            join("hashes", kind), join("checks", np.uint32), join("starts", np.int32))


def _result(doc: np.ndarray, values: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> pa.Table:
    order = np.argsort(doc, kind="stable")
    doc, values = doc[order], values[order]
    runs = np.flatnonzero(np.diff(doc, prepend=-1))
    return pa.table({"doc_order": pa.array(ids[doc[runs]], pa.int64()), "doc_key": pa.array(keys[doc[runs]], pa.int64()),
                     "found": pa.array([x.tobytes() for x in np.split(values, runs[1:])] if len(runs) else [], pa.binary())})


def _passed_on(table: pa.Table) -> pa.Table:
    one = lambda name: pa.array([int.from_bytes(x, "little", signed=True) for x in table[name].to_pylist()], pa.int64())
    return pa.table({"doc_order": one("ids"), "doc_key": one("keys"), "found": table["hashes"].combine_chunks()})


def _short(h: np.ndarray, bits: int) -> np.ndarray:
    """31 bits of the hash below those of its range, shifted to leave room for a flag."""
    return ((h << np.uint64(bits)) >> np.uint64(33)).astype(np.uint32) << np.uint32(1)


def _named(h: np.ndarray, bits: int) -> np.ndarray:
    """The range and the 31 bits below it, by which a shared block is reported."""
    return (h >> np.uint64(64 - bits) << np.uint64(32)) | (_short(h, bits) >> np.uint32(1)).astype(np.uint64)


def _probe(block: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every rolling run of `block` words, flagged where it is a reference block.

    Of a run that several documents of a chunk share, one of them is sent on;
    the others are known to share it already.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                ids, keys = (part[c].to_numpy() for c in ("doc_order", "doc_key"))
                words = hash_words(part["text"])
                h, at = windows(words, block)
                if not len(h):
                    continue
                doc = words.row[at]
                short = _short(h, bits) | ((at - words.first[doc]) % block == 0).astype(np.uint32)
                shared = _in_several(h, doc)
                if shared is not None:
                    again, local = shared
                    if again.any():
                        yield _direct(doc[again], _named(h[again], bits), ids, keys, bits)
                    short |= again.astype(np.uint32)  # the one sent on may stand for another's reference block
                    h, doc, short = h[~local], doc[~local], short[~local]
                yield _pack({"hashes": h, "short": short}, doc, ids, keys, bits)
    return run


def _in_several(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Which hashes stand in several documents of the chunk, and which of those not in the first of them."""
    order = np.argsort(h, kind="stable")
    s, d = h[order], doc[order]
    start = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))
    size = np.diff(np.append(start, len(s)))
    if (size == 1).all():
        return None
    least = np.repeat(d[start], size)
    several = np.repeat(np.maximum.reduceat(d, start) != d[start], size)
    again, local = np.zeros(len(h), bool), np.zeros(len(h), bool)
    again[order], local[order] = several, several & (d != least)
    return again, local


def _shared_blocks(table: pa.Table) -> pa.Table:
    """Runs of words of one hash range that are a reference block of one document and stand in another."""
    key = table["range"][0].as_py()
    if key < 0:
        return _passed_on(table)
    ids, keys, doc, short, _, _ = _unpack(table, np.uint32)
    value = np.sort((short.astype(np.uint64) << np.uint64(32)) | doc.astype(np.uint64))
    h = value >> np.uint64(33)
    start = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    size = np.diff(np.append(start, len(h)))
    value, h = (x[np.repeat(size > 1, size)] for x in (value, h))
    if not len(h):
        return _result(np.zeros(0, np.int64), np.zeros(0, np.uint64), ids, keys)
    start = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    doc, flag = (value & np.uint64(0xFFFFFFFF)).astype(np.int64), (value >> np.uint64(32)) & np.uint64(1)
    size = np.diff(np.append(start, len(h)))
    several = (np.maximum.reduceat(ids[doc], start) != np.minimum.reduceat(ids[doc], start)) & (np.maximum.reduceat(flag, start) > 0)
    use = np.repeat(several, size)
    return _result(doc[use], (np.uint64(key) << np.uint64(32)) | h[use], ids, keys)


def _extend(block: int, window: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The full windows around every shared block, as hashes of 96 bits with their first word's position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                order = np.argsort(part["doc_order"].to_numpy(), kind="stable")  # so that the first of several is the smallest
                part = part.take(pa.array(order))
                ids, keys = (part[c].to_numpy() for c in ("doc_order", "doc_key"))
                words = hash_words(part["text"])
                near = _around(words, part["found"], block, window, bits)
                h, at = windows(words, window)
                check, _ = windows(words, window, base=0x369DEA0F31A53F85)
                use = near[at]
                h, at, check = h[use], at[use], (check[use] >> np.uint64(32)).astype(np.uint32)
                if not len(h):
                    continue
                doc = words.row[at]
                starts = (at - words.first[doc]).astype(np.int32)
                later = _later(h, check, ids[doc])
                if later.any():
                    yield _direct(doc[later], starts[later], ids, keys, bits)
                    h, doc, check, starts = (x[~later] for x in (h, doc, check, starts))
                yield _pack({"hashes": h, "checks": check, "starts": starts}, doc, ids, keys, bits)
    return run


def _around(words: Words, found: pa.Array, block: int, window: int, bits: int) -> np.ndarray:
    """Which words start a window that holds a shared block."""
    h, at = windows(words, block)
    h = _named(h, bits)
    near = np.zeros(len(words.hash) + 1, np.int32)
    cut = np.searchsorted(at, words.first)
    for row, cells in enumerate(found.to_pylist()):
        a, b = cut[row], cut[row + 1]
        hit = at[a:b][np.isin(h[a:b], np.frombuffer(b"".join(cells), np.uint64))]
        np.add.at(near, np.maximum(hit - (window - block), words.first[row]), 1)
        np.add.at(near, hit + 1, -1)
    return np.cumsum(near)[:-1] > 0


def _later(h: np.ndarray, check: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which windows also stand under a smaller id."""
    by = np.lexsort((check, h))
    new = np.concatenate([[True], (h[by][1:] != h[by][:-1]) | (check[by][1:] != check[by][:-1])])
    start = np.flatnonzero(new)
    out = np.zeros(len(h), bool)
    out[by] = order[by] > np.repeat(np.minimum.reduceat(order[by], start), np.diff(np.append(start, len(h))))
    return out


def _later_windows(table: pa.Table) -> pa.Table:
    if table["range"][0].as_py() < 0:
        return _passed_on(table)
    ids, keys, doc, h, check, starts = _unpack(table, np.uint64)
    later = _later(h, check, ids[doc])
    return _result(doc[later], starts[later], ids, keys)


def _keep(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the windows found in each document and leave out the words that they cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=8 << 20):
                rows = []
                for text, found in zip(part["text"].to_pylist(), part["found"].to_pylist()):
                    words = (text or "").encode().split()
                    n = len(words)
                    if found:
                        starts = np.frombuffer(b"".join(found), np.int32)
                        cover = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1))
                        words = [w for w, covered in zip(words, cover.tolist()) if not covered]
                    kept = b" ".join(words)
                    rows.append((n, n - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
                n_words, n_removed, kept, digest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_order"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept), pa.array(digest)],
                    ["doc_order", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return run
