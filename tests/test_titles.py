"""Misspelt titles against comparing every pair."""

import random

from workforce.operators.titles import match_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_matches_comparing_all_pairs(spark):
    draw = random.Random(2)
    agreed = ["", "hr", "clerk", "clark", "data analyst", "data analysts", "chef", "ingénieur qualité", "senior engineer", "senior engineers", None]
    titles = [None, "", "h", "x"]
    for _ in range(300):
        title = list(draw.choice(agreed[:-1]))
        for _ in range(draw.choice([0, 1, 2, 2, 3])):
            at = draw.randint(0, len(title))
            title[at:at + draw.choice([0, 1, 1])] = draw.choice(["", "e", "z", "é"])
        titles.append("".join(title))
    expected = set()
    for title in {t for t in titles if t is not None}:
        found = [(distance(title, a), a) for a in agreed if a is not None]
        found = [(e, a) for e, a in found if e <= (1 if len(a) < 12 else 2)]
        edits, match = min(found) if found else (None, None)
        expected.add((title, titles.count(title), match, edits))
    table = lambda values: spark.createDataFrame([(v,) for v in values], "title string")
    assert set(map(tuple, match_titles(table(titles), table(agreed)).collect())) == expected


def test_no_titles(spark):
    none = spark.createDataFrame([], "title string")
    assert match_titles(none, none).collect() == []
