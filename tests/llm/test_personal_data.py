"""Personal data spans against the same rules in Python's regular expressions.  All data are made up."""

import random
import re

import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.personal_data import personal_data, posterior, reliabilities, span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_base_spans_match_the_plain_patterns(spark):
    draw = random.Random(4)
    bits = ["a", "Z9", "@", ".", ".", "-", "_", " ", "1", "25", "256", "4785380592391139", "4111-1111 1111-1111", "+", "+1 (743) 555-3824", "(", "\n",
            "é", "😀", "me@x.org", "10.0.0.1", "x.y@", "%", "007"]
    texts = [None, "", "@", "+", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "٣٤٥", "😀 me@example.com", "9" * 20000, "a" * 50000 + "@", ("x@y.zz " * 3000)]
    texts += ["".join(draw.choice(bits) for _ in range(draw.randint(1, 30))) for _ in range(1500)]
    got = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", span_list("base_spans").alias("s"))
    for r in got.collect():
        assert r.s == plain(texts[r.doc_id]), texts[r.doc_id][:80]


def test_candidates_with_agreeing_labelers_are_added(spark):
    draw = random.Random(5)
    number = lambda: f"({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
    rows = [(i, f"Please call {number()} today") for i in range(60)] + [(100 + i, f"lot {draw.randint(10, 99)}.{draw.randint(100, 999)}.{draw.randint(100, 999)} sold") for i in range(60)]
    rows += [(300, "mail joe [at] example [dot] com"), (301, None)]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(got[i].spans) == 1 and got[i].spans[0][:2] == ("phone", 12) and not got[i].base_spans for i in range(60))
    assert not any(got[100 + i].spans for i in range(60)) and not got[301].spans


def test_reliabilities_recover_made_up_labelers():
    draw, true = random.Random(6), [(0.9, 0.05), (0.7, 0.1), (0.8, 0.2)]
    counts = {}
    for _ in range(20000):
        real = draw.random() < 0.3
        votes = tuple(int(draw.random() < (t if real else f)) for t, f in true)
        counts[votes] = counts.get(votes, 0) + 1
    share, trust = reliabilities(counts)
    assert abs(share - 0.3) < 0.05 and all(abs(a - b) < 0.08 for x, y in zip(trust, true) for a, b in zip(x, y))
    assert posterior((1, 1, 1), share, trust) > 0.95 > 0.05 > posterior((0, 0, 0), share, trust)


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
