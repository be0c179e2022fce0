"""Passage removal against a plain reading of the rule."""

import hashlib
import random

import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.repeats import remove_repeated_passages


def plain(rows, window):
    words = {i: (t or "").encode().split() for i, t in enumerate(t for _, t in rows)}
    seen = {}
    for i, (doc, _) in enumerate(rows):
        for p in range(len(words[i]) - window + 1):
            w = tuple(words[i][p:p + window])
            seen[w] = min(seen.get(w, 2**63), 2**63 - 1 if doc is None else doc)
    out = []
    for i, (doc, _) in enumerate(rows):
        order, gone = 2**63 - 1 if doc is None else doc, set()
        for p in range(len(words[i]) - window + 1):
            if seen[tuple(words[i][p:p + window])] < order:
                gone.update(range(p, p + window))
        kept = b" ".join(w for k, w in enumerate(words[i]) if k not in gone)
        out.append((doc, len(words[i]), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(spark, rows, window):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeated_passages(docs, window).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    return sorted(map(tuple, got), key=str)


@pytest.mark.parametrize("window", [6, 7])
def test_matches_the_plain_rule(spark, window):
    # Made-up texts: few distinct words and copied passages, so that windows repeat at every offset.
    draw = random.Random(window)
    passages = [[draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(draw.randint(4, 40))] for _ in range(12)]
    rows = []
    for doc in range(120):
        parts = [w for _ in range(draw.randint(0, 4)) for w in (draw.choice(passages) if draw.random() < 0.5 else [f"w{draw.random()}"] * 5)]
        rows.append((doc, draw.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(None, rows[3][1]), (200, None), (201, ""), (202, " \n "), (50, rows[50][1]), (51, rows[7][1] + " end"),
             (203, " ".join(["same"] * 5000)), (204, " ".join(["same"] * 40)), (205, "été 中文 " * 20), (206, "x été 中文 " + "été 中文 " * 9)]
    assert result(spark, rows, window) == plain(rows, window)


def test_empty_table(spark):
    assert result(spark, [], 50) == []
