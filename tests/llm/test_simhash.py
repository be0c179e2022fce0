"""Fingerprints and their groups against counting bits and comparing all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("workforce.llm")

from pyspark.sql import functions as F

from workforce.llm.simhash import BITS, close_fingerprints, simhash_groups


def groups(prints, errors):
    """The smallest of the fingerprints that each one reaches."""
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) % 2 ** 64).bit_count() <= errors:
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {p: find(p) for p in prints}


def made_up(draw, clusters, size, flips):
    """Fingerprints around random centres, chained so that many are only reached through others."""
    out = set()
    for _ in range(clusters):
        at = draw.getrandbits(BITS)
        for _ in range(draw.randint(1, size)):
            for bit in draw.sample(range(BITS), draw.randint(1, flips)):
                at ^= 1 << bit
            out.add(at - 2 ** 63)
    return sorted(out)


@pytest.mark.parametrize("errors", [0, 1, 4, 7])
def test_links_connect_what_all_pairs_connect(spark, errors):
    from workforce.llm.components import connected_components

    prints = made_up(random.Random(errors), 60, 14, errors + 2)
    base = random.Random(1).getrandbits(63)
    prints = sorted({*prints, *(base ^ (i << 20) for i in range(256)), *(base ^ (1 << 40) ^ i for i in range(64)), 0, -1, 1})
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), errors)
    assert all(((r.a ^ r.b) % 2 ** 64).bit_count() <= 64 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == groups(prints, errors)


def test_documents_match_counting(spark):
    # Made-up texts: near copies, repeated words, every kind of white space and odd rows.
    draw, rows = random.Random(5), []
    for doc in range(150):
        if doc % 15 == 0:
            text = [draw.choice(["Ab", "cd", "Éf", "gh"]) + str(draw.randint(0, 60)) for _ in range(draw.choice([3, 60, 400]))]
        text = list(text)
        text[draw.randrange(len(text))] = f"new{doc}"
        rows.append((900 - doc, draw.choice([" ", "\n", " \t\x0b\x0c\r "]).join(text)))
    rows += [(3, None), (4, ""), (5, " \n "), (6, "One"), (7, "one "), (8, "one two three four"), (None, "one"), (9, rows[0][1]), (9, "one"), (10, "a b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")

    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return [b" ".join(words[i:i + 4]).decode() for i in range(max(len(words) - 3, 1))] if words else []

    every = sorted({s for _, text in rows for s in shingles(text)})
    hashed = {r[0]: r[1] for r in spark.createDataFrame([(s,) for s in every], "s string").select("s", F.xxhash64("s")).collect()}

    def fingerprint(text):
        found = shingles(text)
        bits = Counter(b for s in found for b in range(64) if hashed[s] >> b & 1)
        return sum(1 << b for b, n in bits.items() if 2 * n > len(found))

    prints = [(doc, fingerprint(text)) for doc, text in rows]
    root = groups(sorted({p for doc, p in prints if doc is not None}), 4)
    least = {}
    for doc, p in prints:
        if doc is not None:
            least[root[p]] = min(doc, least.get(root[p], doc))
    expected = [(doc, f"{p:016x}", None if doc is None else least[root[p]]) for doc, p in prints]
    got = simhash_groups(df)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_a_long_text_is_read_in_parts(spark, monkeypatch):
    from workforce.llm import simhash

    text = " ".join(str(i * i % 977) for i in range(5000)).encode()
    whole = simhash.fingerprint(text, 4)
    monkeypatch.setattr(simhash, "_SHINGLES", 77)
    assert simhash.fingerprint(text, 4) == whole != 0


def test_a_dense_cluster_is_not_compared_pair_by_pair():
    from workforce.llm.simhash import Trie, smallest_reachable

    paths = np.arange(1 << 12, dtype=np.uint64)  # every value of twelve bits
    trie, all_paths = Trie(paths, 4), (0, 1 << 12)
    near = trie.close(all_paths, all_paths, 0, 1, 1)
    known = smallest_reachable(len(paths), *near)
    assert near.shape[1] == 12 << 11 and not known.any()
    assert trie.close(all_paths, all_paths, 0, 2, 4, known).shape[1] == 0


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
