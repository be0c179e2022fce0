"""Hashes of words and word windows, computed for many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts hashed together; the arrays of one chunk take about fifty times this much memory.
CHUNK_BYTES = 2 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


class Words(NamedTuple):
    """The words of a chunk in order: their hash, their text's row, and where each row's words begin."""

    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray  # one entry per row and one at the end


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    return _powers(base, 1 << max(n, 1024).bit_length())[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash the words of each text, which are separated by ASCII white space; null texts have none.

    lower: read A-Z as a-z.
    """
    text = pa.large_string()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(text), ""), pa.scalar("", text), pa.scalar("\n", text))
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if len(ended) else np.zeros(0, np.uint8)
    space = _SPACES[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))  # every text ends in white space, so edges alternate
    begin, end = edge[0::2], edge[1::2]
    base = 0x5851F42D4C957F2D
    value = _RANDOM[_LOWER[data] if lower else data] * powers(base, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    h = mix((total[end] - total[begin]) * powers(inverse(base), len(data) + 1)[begin] + (end - begin).astype(np.uint64))
    first = np.searchsorted(begin, offsets - offsets[0])
    return Words(h, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def windows(words: Words, size: int, base: int = 0x2545F4914F6CDD1D) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words inside one text, and the index of its first word."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * powers(base, n), dtype=np.uint64)])
    at = np.flatnonzero(words.first[words.row[: n - size + 1] + 1] >= np.arange(size, n + 1))
    return mix((total[at + size] - total[at]) * powers(inverse(base), n)[at]), at
