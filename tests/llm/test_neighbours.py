"""Nearest neighbours against brute force."""

import numpy as np
import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.neighbours import nearest_neighbours


def search(spark, rows, k):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def exact(ids, x, query, k):
    scores = (x * x[ids == query][0]).sum(axis=1)
    keep = ids != query
    best = np.lexsort((ids[keep], -scores[keep]))[:k]
    return list(zip(ids[keep][best].tolist(), scores[keep][best].tolist()))


@pytest.mark.parametrize("scale", [False, True])
def test_recall_over_nine_tenths_even_without_clusters(spark, scale):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(12000, 32)).astype(np.float32)
    if scale:
        x *= draw.uniform(0.5, 2, size=(12000, 1)).astype(np.float32)
    ids = np.arange(12000)
    found = search(spark, [(int(i), v.tolist()) for i, v in zip(ids, x)], 20)
    assert len(found) == 600
    hits = [len({i for i, _ in found[q]} & {i for i, _ in exact(ids, x.astype(float), q, 20)}) for q in range(0, 12000, 400)]
    assert np.mean(hits) / 20 >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 0.0]) for i in range(30)] + [(40, [5.0, 0.0, 1.0]), (41, None), (60, [0.0, 0.0, 0.0]), (80, [1.0, None, 1.0]),
            (100, [float("nan"), 1.0, 1.0]), (42, [float("inf"), 1.0, 1.0]), (43, [1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (40, [5.0, 0.0, 1.0])]
    found = search(spark, rows, 5)
    assert set(found) == {0, 20, 40}
    assert [i for i, _ in found[20]] == [0, 1, 2, 3, 4] and found[40] == [(i, 5.0) for i in range(5)]


def test_few_and_no_rows(spark):
    assert search(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.5])], 20) == {0: [(1, -1.0)]}
    assert search(spark, [], 20) == {}
