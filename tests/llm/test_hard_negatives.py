"""Hard negatives against scoring every row with every anchor."""

import numpy as np
import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.hard_negatives import bit_planes, hard_negatives, products, subset_sums

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, anchors, positives, negatives, least, most):
    rows = sorted({i: (i, [int(np.floor(c * 256)) for c in v], l) for i, v, l in rows}.values())
    out = []
    for a, x, label in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, l) for b, y, l in rows if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            good = [(-s, b) for s, b, l in scored if l != label and least * -p <= 100 * -s <= most * -p][:negatives]
            out += [(a, positive, rank, b, -p, s) for rank, (s, b) in enumerate(good, 1)]
    return sorted(out)


def mined(spark, rows, anchors, **settings):
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(df, spark.createDataFrame([(a,) for a in anchors], "vec_id long"), **settings)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("size", [1, 8, 21])
def test_matches_all_products(spark, size, monkeypatch):
    monkeypatch.setattr("workforce.llm.hard_negatives.BLOCK_ROWS", 70)
    monkeypatch.setattr("workforce.llm.hard_negatives.BLOCK_ANCHORS", 9)
    draw = np.random.default_rng(size)
    centre = draw.normal(size=(4, size))
    rows = [(i, (centre[i % 4] + draw.normal(size=size)).round(1).tolist(), int(draw.integers(0, 3))) for i in range(300)]
    rows += [(400 + i, rows[5][1], 1 + i % 2) for i in range(60)]  # copies of one vector under two labels
    anchors = [i for i, _, _ in rows if i % 9 == 0]
    expected = plain(rows, anchors, 5, 3, 50, 95)
    assert expected and mined(spark, rows, anchors) == expected
    assert mined(spark, rows, anchors[:7], positives=2, negatives=9, least=10, most=100) == plain(rows, anchors[:7], 2, 9, 10, 100)


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.6], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2), (3, [0.9, 0.1], None), (4, None, 2), (5, [1.0, None], 2),
            (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [], 2), (9, [1.0], 2), (None, [0.9, 0.0], 2), (10, [1e300, 1.0], 2)]
    assert mined(spark, rows, [0, 2, 4, 77]) == [(0, 1, 1, 2, 256 * 256 + 128 * 153, 256 * 230)]


def test_no_rows_and_single_labels(spark):
    assert mined(spark, [], [0]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1)], [0]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 2)], [0]) == []


@pytest.mark.parametrize("largest", [1, 255, 2 ** 20])
def test_looked_up_products(largest):
    draw = np.random.default_rng(largest)
    x, a = draw.integers(-largest, largest + 1, (50, 13)), draw.integers(-largest, largest + 1, (5, 13))
    assert np.array_equal(products(subset_sums(a), bit_planes(x)), a @ x.T)
