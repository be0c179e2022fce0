"""Whitened components against a singular value decomposition of all centred vectors at once."""

import numpy as np
import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>"


def whitened(spark, rows, **settings):
    got = whiten(spark.createDataFrame(rows, SCHEMA), **settings)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return got.orderBy("vec_id", "component").collect()


def compare(rows, got, components):
    x = np.floor(np.array([v for _, v in sorted(rows)]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    _, lengths, vectors = np.linalg.svd(centred, full_matrices=False)
    values, vectors = lengths[:components] ** 2 / len(fit), vectors[:components].T
    white = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    of = lambda name: np.array([r[name] for r in got], float).reshape(len(x), components)
    signs = np.sign((of("whitened") * white).sum(axis=0))
    assert np.abs(of("whitened") * signs - white).max() < 1e-7
    assert np.allclose(of("explained"), values / np.trace(centred.T @ centred / len(fit)), rtol=1e-8)
    assert {r.n for r in got} == {len(fit)} and len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-8
    exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0))) for v in x]
    assert [r.deviation for r in got[::components]] == [d if d < 2 ** 63 else None for d in exact]


def test_matches_singular_vectors_with_copies(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(400, 12)) * np.arange(1, 13) + 3)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    compare(rows, whitened(spark, rows), 4)


def test_nearly_dependent_and_constant_dimensions(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(500, 3)) * [4000, 30, 1]
    x = np.column_stack([x, np.full(500, 9.0), x[:, 0] * 2, np.floor(x[:, 1]), x[:, 0] + x[:, 2] / 64])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    compare(rows, whitened(spark, rows), 4)


def test_fewer_directions_than_components(spark):
    got = whitened(spark, [(0, [1.0, 1.0, 5.0]), (1, [2.0, 2.0, 5.0]), (2, [4.0, 4.0, 5.0]), (2, [4.0, 4.0, 5.0])])
    assert [(r.vec_id, r.component) for r in got] == [(0, 1), (1, 1), (2, 1), (2, 1)]
    assert got[0].explained == pytest.approx(1) and got[0].identity_error < 1e-9


def test_odd_rows(spark):
    odd = [(5, None), (6, []), (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, [1.0, float("-inf")]), (10, [1.0]), (11, [1e300, 0.0])]
    got = whitened(spark, [(0, [1.0, 0.0]), (None, [0.0, 3.0]), (2, [-2.0, 1.0])] + odd, components=1)
    assert [r.vec_id for r in got] == [None, 0, 2] and got[0].n == 3
    assert whitened(spark, []) == [] and whitened(spark, odd[:2]) == [] and whitened(spark, [(1, [2.0, 3.0])] * 3) == []


def test_a_deviation_beyond_64_bits_is_null(spark):
    got = whitened(spark, [(i, [v]) for i, v in enumerate([8e6, -8e6, 0.0])], components=1)
    assert [r.deviation for r in got] == [None, None, 0]
