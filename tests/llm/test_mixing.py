"""Raked weights and the sample they give."""

import random

import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.mixing import keep_rates, rake, sample_to_targets, tempered


def test_raking_meets_every_margin():
    draw = random.Random(1)
    cells = {(s, l, t): draw.randint(1, 1000) for s in "abc" for l in "xy" for t in "123"}
    targets = [{"a": 0.2, "b": 0.5, "c": 0.3}, {"x": 0.9, "y": 0.1}, {"1": 0.4, "2": 0.4, "3": 0.2}]
    factors, total = rake(cells, targets), sum(cells.values())
    for i, target in enumerate(targets):
        for value, share in target.items():
            assert abs(sum(n * factors[k] for k, n in cells.items() if k[i] == value) / total - share) < 1e-6
    rates = keep_rates(cells, factors, 0.3 * total)
    assert abs(sum(n * rates[k] for k, n in cells.items()) - 0.3 * total) < 1 and max(rates.values()) <= 1
    assert abs(sum(tempered({"a": 9.0, "b": 1.0}, 0.5).values()) - 1) < 1e-9 and tempered({"a": 9.0, "b": 1.0}, 0.5)["b"] == 0.25


def test_sample_follows_the_targets_and_can_be_repeated(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(5, 60))), "big" if i % 10 else "small", lang)
            for i in range(6000) for lang, words in [draw.choice([("en", "the of and to in".split()), ("de", "der die und zu im".split())])]]
    rows += [(7000, None, "big", "en"), (7001, "", None, None), (7002, "word " * 500, None, "en"), (None, "no id", "big", "en")]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, source string, lang string, keep_rate double")
    targets = {"source": {"big": 0.7, "small": 0.3}, "language": {"en": 0.5, "de": 0.5}}
    got = sample_to_targets(docs.repartition(3), share=0.25, topics=2, targets=targets).collect()
    assert got[0].keep_rate == 1.5 and "topic" in got[0]
    total = sum(r.n_tokens for r in got)
    assert abs(sum(r.n_tokens for r in got if r.source == "small") / total - 0.3) < 0.04
    assert abs(sum(r.n_tokens for r in got if r.lang == "de") / total - 0.5) < 0.04
    assert abs(total / sum(len((r[1] or "").split()) for r in rows) - 0.25) < 0.03
    again = sample_to_targets(docs.repartition(7), share=0.25, topics=2, targets=targets).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in again)
    assert not {7000, 7001, 7002} & {r.doc_id for r in got}


def test_empty_table(spark):
    assert sample_to_targets(spark.createDataFrame([], "doc_id long, text string, source string, lang string")).collect() == []
