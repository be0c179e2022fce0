"""Sampled segmentations of texts into the pieces of a SentencePiece model.

A word can be put together from pieces in many ways, which form a lattice.  The
lattice is filtered forwards, which sums the weight of all ways to reach each
place, and sampled backwards from those sums, so every segmentation comes up in
proportion to its weight.  The lattices of a batch's different words are built
once and together, and the first ones are kept for later batches.  Random
numbers are a hash of the row's key and the place in its text: the same row is
always cut alike, however rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.text_hash import chunks, inverse, mix, powers

BATCH_BYTES = 3 << 19
# Words whose lattices are kept from one batch to the next.
KEPT_WORDS = 100_000
BASE = 0x5DEECE66D
FALLBACK = -25.0  # log weight of spelling a character in bytes


class Pieces:
    """The pieces of a model with a log weight each: scores of a unigram model as they are, ranks of a BPE model by Zipf's law."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        unigram = model.trainer_spec.model_type == 1
        self.bytes_of: list[bytes] = []
        self.byte_id = np.full(256, -1, np.int64)
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for i, piece in enumerate(model.pieces):
            text = piece.piece.replace("▁", " ")
            if piece.type == 6:
                value = int(piece.piece[3:-1], 16)
                self.byte_id[value] = i
                self.bytes_of.append(bytes([value]))
                continue
            self.bytes_of.append(text.encode() if piece.type in (1, 4) else b"")
            # Texts are cut into runs of spaces and words with a space in front, so other pieces with spaces find no place.
            if piece.type in (1, 4) and (" " not in text[1:] or not text.strip(" ")):
                weight = piece.score if unigram else -float(np.log(2 - min(piece.score, 0)))
                h = _hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), len(text))
                by_length.setdefault(len(text), []).append((int(h[0]), i, weight))
        if (self.byte_id < 0).any():
            raise ValueError("the model has no byte pieces, so it cannot spell every text")
        self.weight = np.full(len(model.pieces) + 1, FALLBACK)  # the last is for characters without a piece
        self.table = {}
        for size, entries in sorted(by_length.items()):
            h, ids, weights = zip(*sorted(entries))
            self.table[size] = (np.array(h, np.uint64), np.array(ids, np.int32))
            self.weight[list(ids)] = weights
        self.known: dict[str, int] = {}
        self.lattice: _Lattice | None = None
        # Most runs of characters are no piece; this tells most of them apart without a search.
        self.maybe = np.zeros(1 << 21, bool)
        for h, _ in self.table.values():
            self.maybe[(h >> np.uint64(43)).astype(np.int64)] = True

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and how many each text has."""
        words, names, sizes = _cut(texts)
        if not len(words):
            return np.zeros(0, np.int32), sizes
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = mix(np.repeat(keys.view(np.uint64), sizes) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        lattice, numbers = self._lattices(names)
        ids, counts = self._backward(lattice, numbers[words], seeds)
        per_text = np.bincount(np.repeat(np.arange(len(texts)), sizes), counts, len(texts)).astype(np.int64)
        return self._spell(ids, per_text)

    def _lattices(self, names: list[str]) -> tuple["_Lattice", np.ndarray]:
        """Lattices that hold the words, and each word's number there; those of earlier words are kept."""
        fresh = [n for n in dict.fromkeys(names) if n not in self.known]
        number = dict(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        lattice = self.lattice
        if fresh:
            lattice = _Lattice(self, fresh) if lattice is None else lattice.beside(_Lattice(self, fresh))
        numbers = np.array([self.known[n] if n in self.known else number[n] for n in names])
        if len(self.known) + len(fresh) <= KEPT_WORDS:
            self.known |= number
            self.lattice = lattice
        return lattice, numbers

    @staticmethod
    def _backward(lattice: "_Lattice", words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node, first, active = lattice.last[words], lattice.first[words], np.arange(len(words))
        counts, steps = np.zeros(len(words), np.int64), []
        while len(active):
            seeds = mix(seeds + np.uint64(1))
            chance = (seeds >> np.uint64(12)).astype(np.float64) / (1 << 52)
            edge = lattice.choose(node, node + chance)
            steps.append((active, lattice.ids[edge]))
            counts[active] += 1
            node = node - lattice.sizes[edge]
            go = node > first
            node, first, active, seeds = node[go], first[go], active[go], seeds[go]
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], np.int64)
        for back, (active, chosen) in enumerate(steps, 1):
            ids[ends[active] - back] = chosen
        return ids, counts

    def _spell(self, ids: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece, which are held as negative code points, by their bytes."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids.astype(np.int32), per_text
        code = -ids[unknown]
        size = 1 + (code > 0x80) + (code > 0x800) + (code > 0x10000)  # code points are held one too high
        length = np.ones(len(ids), np.int64)
        length[unknown] = size
        out = np.repeat(ids, length)
        spelled = np.frombuffer("".join(map(chr, (code - 1).tolist())).encode(), np.uint8)
        out[np.repeat(ids < 0, length)] = self.byte_id[spelled]
        of_text = np.repeat(np.arange(len(per_text)), per_text)
        return out.astype(np.int32), np.bincount(of_text, length, len(per_text)).astype(np.int64)


def _cut(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The words of all texts as numbers, the different words, and how many words each text has.

    A space stands before each text.  A word begins with its space; spaces
    before that are a word of their own.
    """
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy() * (pc.binary_length(texts).to_numpy() > 0)
    coded = split.filter(pa.array(sizes > 0)).flatten().dictionary_encode()
    names, found = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    empty = found == (names.index("") if "" in names else -1)
    begins = np.zeros(len(found) + 1, bool)
    begins[np.cumsum(sizes) - sizes] = True
    kept = np.flatnonzero(~empty | ~np.append(False, empty[:-1]) | begins[:-1])
    words, gap = found[kept].astype(np.int64), empty[kept]
    spaces, kind = np.unique(np.diff(np.append(kept, len(found)))[gap], return_inverse=True)
    words[gap] = len(names) + kind
    of_text = np.repeat(np.arange(len(texts)), sizes)
    return words, [" " + n for n in names] + [" " * n for n in spaces.tolist()], np.bincount(of_text[kept], minlength=len(texts))


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` characters."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(11)) * powers(BASE, len(codes)), dtype=np.uint64)])
    return mix((total[size:] - total[:-size]) * powers(inverse(BASE), len(codes))[: len(codes) - size + 1])


class _Lattice:
    """Lattices of many words side by side; a word of n characters has n + 1 nodes."""

    def __init__(self, pieces: Pieces, words: list[str]):
        length = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), length)
        end = np.cumsum(length)
        self.first = end - length + np.arange(len(words))
        self.last = self.first + length
        left = end[word] - np.arange(len(codes))  # characters up to the end of the word
        node = np.arange(len(codes)) + word
        longest = max(pieces.table)
        ids = np.zeros((len(codes) + len(words), longest + 1), np.int32)  # by end node and size; 0 is none
        ids[node + 1, 1] = -(codes.astype(np.int32) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(11)) * powers(BASE, len(codes)), dtype=np.uint64)])
        back = powers(inverse(BASE), len(codes))
        for size, (known, numbers) in pieces.table.items():
            at = np.flatnonzero(left >= size)
            h = mix((total[at + size] - total[at]) * back[at])
            likely = pieces.maybe[(h >> np.uint64(43)).astype(np.int64)]
            at, h = at[likely], h[likely]
            found = np.minimum(np.searchsorted(known, h), len(known) - 1)
            hit = known[found] == h
            ids[node[at[hit]] + size, size] = numbers[found[hit]]
        edge = np.flatnonzero(ids)
        into, self.sizes = np.divmod(edge, longest + 1)
        self.ids = ids.ravel()[edge]
        weight = pieces.weight[np.maximum(self.ids, -1)]
        edges = np.bincount(into, minlength=len(ids))
        self.edge_end = np.cumsum(edges) - 1
        share = self._forward(into, weight, len(ids))
        total = np.cumsum(share)
        start = (self.edge_end + 1 - edges)[into]
        self.reached = into + np.minimum(total - total[start] + share[start], 1 - 1e-9)

    def choose(self, node: np.ndarray, point: np.ndarray) -> np.ndarray:
        """The edge into each node on whose share the point falls; long pieces come last and are tried first."""
        edge, first, open_ = self.edge_end[node], self.edge_end[node - 1] + 1, np.arange(len(node))
        while len(open_):
            at = edge[open_]
            open_ = open_[(at > first[open_]) & (self.reached[at - 1] > point[open_])]
            edge[open_] -= 1
        return edge

    def beside(self, other: "_Lattice") -> "_Lattice":
        """Both lattices' words, those of `other` after the own."""
        out, nodes, edges = object.__new__(_Lattice), len(self.edge_end), len(self.ids)
        for name, moved in (("first", nodes), ("last", nodes), ("reached", nodes), ("edge_end", edges), ("ids", 0), ("sizes", 0)):
            setattr(out, name, np.concatenate([getattr(self, name), getattr(other, name) + moved]))
        return out

    def _forward(self, into: np.ndarray, weight: np.ndarray, nodes: int) -> np.ndarray:
        """Each edge's share of the weight that reaches its end node."""
        reach = np.zeros(nodes)
        depth = into - np.repeat(self.first, self.last - self.first + 1)[into]
        order = np.argsort(depth.astype(np.int16 if depth.max() < 1 << 15 else np.int64), kind="stable")
        cuts = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
        for a, b in zip(cuts, cuts[1:]):
            now = order[a:b]
            sums = reach[into[now] - self.sizes[now]] + weight[now]
            start = np.flatnonzero(np.diff(into[now], prepend=-1))
            reach[into[now][start]] = np.logaddexp.reduceat(sums, start)
        return np.exp(reach[into - self.sizes] + weight - reach[into])


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def encode_sampled(docs: DataFrame, model: str, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text as sampled piece ids: the id, piece_ids and n_pieces.

    model: path of a SentencePiece model with byte pieces.  Decoding the ids
    gives back the text exactly, white space and unknown characters included;
    every batch is decoded to make sure.
    Null texts have null ids, empty ones none.  Rows with equal ids and texts
    are cut alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            for part in chunks(batch, size=BATCH_BYTES):
                texts = pc.fill_null(part["text"], "")
                ids, counts = pieces.sample(texts, part["key"].to_numpy())
                if b"".join(map(pieces.bytes_of.__getitem__, ids.tolist())) != "".join(" " + t for t in texts.to_pylist() if t).encode():
                    raise ValueError("the pieces do not give back the text")
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=part["text"].is_null())
                yield pa.RecordBatch.from_arrays([part["id"], lists, pa.array(counts)], ["id", "piece_ids", "n_pieces"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.xxhash64(F.lit(seed), F.col(id_column)).alias("key"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, piece_ids array<int>, n_pieces long").withColumnRenamed("id", id_column))


def decode_pieces(encoded: DataFrame, model: str, id_column: str = "doc_id", pieces_column: str = "piece_ids") -> DataFrame:
    """The text of every list of piece ids: the id and text; null lists have null texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                texts = [None if ids is None else pieces.decode(ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return (encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("ids"))
            .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column))
