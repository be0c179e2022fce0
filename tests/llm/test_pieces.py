"""Sampled segmentations: exact round trips, reproducibility and the right distribution."""

import os
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.pieces import FALLBACK, decode_pieces, encode_sampled, pieces_of


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = [None, "", " ", "  two  spaces ", "The cat\nsat.\r\n\tOn", "▁ literal ▁mark", "émigré 中文 😀 \x00\x7f", "x" * 3000, "一二三" * 20000, " " * 700, "if a:\n    b\n" + " " * 16 + "c  ", "word " * 5000, "\n\n\n", "� "]


def test_round_trip_and_reproducibility(spark, model):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (4, TEXTS[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = encode_sampled(docs.repartition(1), model)
    assert sorted(decode_pieces(once, model).collect(), key=str) == sorted(docs.collect(), key=str)
    key = lambda r: (str(r.doc_id), r.piece_ids or [])
    assert sorted(map(key, once.collect())) == sorted(map(key, encode_sampled(docs.repartition(5), model).collect()))
    assert all(r.n_pieces == len(r.piece_ids or []) for r in once.collect())
    assert sorted(map(key, once.collect())) != sorted(map(key, encode_sampled(docs, model, seed=1).collect()))


def test_segmentations_come_up_in_proportion_to_their_weight(model):
    pieces, word = pieces_of(model), " then"
    weight = {pieces.bytes_of[i].decode(): pieces.weight[i] for _, ids in pieces.table.values() for i in ids.tolist() if pieces.bytes_of[i].decode() in word}

    def ways(text):
        if not text:
            yield (), 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in weight:
                for rest, w in ways(text[n:]):
                    yield (text[:n], *rest), w + weight[text[:n]]

    expected = {way: exp(w) for way, w in ways(word)}
    total, n = sum(expected.values()), 40000
    ids, counts = pieces.sample(pa.array(["then"] * n), np.arange(n))
    got = Counter(tuple(pieces.bytes_of[i].decode() for i in x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert len(expected) > 5 and FALLBACK < min(weight.values())
    for way, w in expected.items():
        assert abs(got[way] / n - w / total) < 0.01


def test_runs_of_spaces_use_their_own_pieces(model):
    pieces = pieces_of(model)
    longest = max(len(b) for b in pieces.bytes_of if b and not b.strip(b" "))
    ids, _ = pieces.sample(pa.array([f"a{' ' * (n % 12)}b" for n in range(400)]), np.arange(400))
    used = {pieces.bytes_of[i] for i in ids.tolist()}
    assert longest > 8 and {n for n in range(2, 9) if b" " * n in used} >= {2, 4, 8}


def test_no_long_word_is_cut(model):
    # A piece may stand at any place of a long word, multiples of a round length included.
    pieces = pieces_of(model)
    word = "the" * 400
    ids, _ = pieces.sample(pa.array([word] * 50), np.arange(50))
    ends = Counter(np.concatenate([np.cumsum([len(pieces.bytes_of[i]) for i in x]) for x in np.split(ids, np.flatnonzero(np.cumsum([len(pieces.bytes_of[i]) for i in ids]) % 1201 == 0)[:-1] + 1)]) % 1201)
    assert all(ends[place] < 50 for place in range(200, 1200, 200))


def test_empty_table(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode_sampled(none, model).collect() == [] and decode_pieces(encode_sampled(none, model), model).collect() == []
