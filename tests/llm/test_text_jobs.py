"""The jobs over stored tables: their columns, digests and production parameters, on small made-up tables."""

import hashlib
import re

import numpy as np
import pytest

pytest.importorskip("workforce.llm")

from workforce.llm import queries
from workforce.llm.pieces import decode_pieces

SOME = " ".join(f"s{k}" for k in range(60))
TEXTS = [
    None, "", " \n ", "Two words", f"before {SOME} after", f"{SOME}", f"Other start {SOME}", " ".join(f"w{k}" for k in range(200)),
    " ".join(f"W{k}" for k in range(200)) + " end", "Write to jo@example.org or call +44 20 7946 0958.", "Hosts 10.0.0.1, 1.2.3.400; card 4111 1111 1111 1111",
    "été 中文 \U0001F600 ann@x.example.com", "a b c " * 40, "line one\nline two\nline three\nend", "x\nline one\nline two\nline three",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("text-tables"))
    docs = [(i, text, "en", f"site{i % 2}", len(text or "")) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).tolist(), i % 3) for i in range(120)] + [(120, None, 1), (140, [float("nan")] * 8, 1), (160, [0.0] * 8, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").write.parquet(f"{folder}/embeddings.parquet")
    pages = [(1, "http://a.example/1", "<nav>Menu</nav><article><h1>Head</h1><p>Text &amp;\n more</article>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows(df, *columns):
    assert df.columns[:len(columns)] == list(columns)
    return {r[0]: tuple(r)[1:len(columns)] for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_passages(spark, tables):
    kept = {i: words(t) for i, t in enumerate(TEXTS)}
    kept |= {5: [], 6: [b"Other", b"start"]}
    assert rows(queries.passages_removed(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == {
        i: (len(words(t)), len(words(t)) - len(kept[i]), digest(b" ".join(kept[i]))) for i, t in enumerate(TEXTS)}


def test_lines(spark, tables):
    got = rows(queries.lines_removed(spark, tables), "doc_id", "n_lines", "n_removed_lines", "kept_text")
    assert {i: r[2] for i, r in got.items()} == {**dict(enumerate(TEXTS)), 14: "x"}
    assert got[14][1] == 3 and sum(r[1] for r in got.values()) == 3


def test_near_copies(spark, tables):
    got = rows(queries.near_copies(spark, tables), "doc_id", "n_shingles", "component_id")
    sizes = {i: len({tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))}) if w else 0 for i, w in ((i, words((t or "").lower())) for i, t in enumerate(TEXTS))}
    # 58 shared shingles of 60 (documents 4 and 5, and 5 and 6), and 198 of 199 (7 and 8).
    assert got == {i: (n, {5: 4, 6: 4, 8: 7}.get(i, i)) for i, n in sizes.items()}


def test_personal_data(spark, tables):
    held = {9: {"email": "jo@example.org", "phone": "+44 20 7946 0958"}, 10: {"ip": "10.0.0.1", "card": "4111 1111 1111 1111"}, 11: {"email": "ann@x.example.com"}}
    found = {i: [f"{k}:{TEXTS[i].index(x)}:{TEXTS[i].index(x) + len(x)}" for k, x in kinds.items()] for i, kinds in held.items()}
    kinds = ("email", "ip", "card", "phone")
    assert rows(queries.personal_data_found(spark, tables), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans") == {
        i: (*(sum(s.startswith(k) for s in found.get(i, [])) for k in kinds), digest(",".join(found.get(i, []))), ",".join(found.get(i, [])))
        for i in range(len(TEXTS))}


def test_token_counts(spark, tables):
    got = rows(queries.document_tokens(spark, tables), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert got[0] == got[1] == (0, 0, False) and got[3] == (9, 2, False)
    assert {i: r[0] for i, r in got.items()} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_quality(spark, tables):
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    df = queries.document_quality(spark, tables)
    got = rows(df.select(*names), *names)
    assert got[12] == (120, 120, 0, 0, 120, True) and got[3] == (2, 8, 0, 0, 0, True) and got[7][-1] is False
    assert {r.doc_id for r in df.filter("kept").collect()} == {4, 5, 6, 7, 8}


def test_pieces_give_back_the_texts(spark, tables):
    import os

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = queries.sampled_pieces(spark, tables)
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == dict(enumerate(TEXTS))


def test_mixed_sample(spark, tables):
    got = queries.mixed_sample(spark, tables)
    assert got.columns == ["doc_id", "lang", "source", "topic", "n_tokens", "keep_rate"]
    assert all(r.n_tokens == len(words(TEXTS[r.doc_id])) > 0 and 0 < r.keep_rate <= 1 for r in got.collect())


def test_article_texts(spark, tables):
    assert rows(queries.page_articles(spark, tables), "page_id", "url", "text", "n_chars") == {
        1: ("http://a.example/1", "Head\n\nText & more", 17), 2: (None, "", 0)}


def test_fingerprints(spark, tables):
    import xxhash

    def fingerprint(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(len(w) - 3, 1))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert rows(queries.fingerprint_groups(spark, tables), "doc_id", "fingerprint", "component_id") == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_neighbours_and_whitened_vectors(spark, tables):
    vectors = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if r.vec_id < 120}
    near = queries.vector_neighbours(spark, tables)
    assert near.columns[:4] == ["query_id", "rank", "vec_id", "score"]
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in near.collect()}
    best = {}
    for q in range(0, 120, 20):
        scores = sorted((-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        best |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores, 1)}
    assert got.keys() == best.keys() and sum(got[k][0] == best[k][0] for k in best) >= 0.9 * len(best)
    assert all(abs(score - vectors[q] @ vectors[i]) < 1e-9 for (q, _), (i, score) in got.items())

    white = queries.whitened_vectors(spark, tables)
    assert white.columns[:7] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 4 * 121 and white.filter("identity_error > 0.0001 or n != 121").isEmpty()
