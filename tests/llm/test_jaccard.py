"""Near-copy groups against comparing all pairs."""

import random

import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.components import connected_components
from workforce.llm.jaccard import near_duplicate_groups


def plain(rows, words, percent):
    def shingles(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()

    sets = [(doc, shingles(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in sets if doc is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= percent * len(x | y):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return sorted(((d, len(s), None if d is None else find(d)) for d, s in sets), key=str)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_matches_all_pairs(spark, words, percent):
    # Made-up texts: chains of copies with a few words changed, so that links reach documents that don't link themselves.
    draw = random.Random(words)
    rows, text = [], []
    for doc in range(220):
        if doc % 22 == 0:
            text = [draw.choice(["Ab", "cd", "eF", "gh"]) + str(draw.randint(0, 30)) for _ in range(draw.choice([8, 40, 90]))]
        text = list(text)
        for _ in range(draw.choice([0, 1, 1, 2])):
            text[draw.randrange(len(text))] = f"new{draw.randint(0, 400)}"
        rows.append((1000 - doc, draw.choice([" ", "\n"]).join(text)))
    rows += [(1, None), (2, ""), (3, "Two words"), (4, "two\twords"), (5, "two"), (None, rows[0][1]), (6, "Éa b c d e"), (7, "éa b c d e"),
             (rows[5][0], rows[100][1])]
    draw.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, words, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(200, 260)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 200 for i in [*range(200, 260), 500]}}
