"""Line removal, token counts and quality rules against plain versions on small made-up texts."""

import os
import random

import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.lines import remove_repeated_lines
from workforce.llm.quality import keep_good_documents, quality_verdicts
from workforce.llm.token_counts import count_tokens


def plain_lines(rows, size):
    first, windows = {}, []
    for doc, text in rows:
        filled = [(i, x.strip(" \t\r\f\v")) for i, x in enumerate((text or "").split("\n")) if x.strip(" \t\r\f\v")]
        for n in range(len(filled) - size + 1):
            run = filled[n:n + size]
            windows.append((doc, n, tuple(x for _, x in run), [i for i, _ in run]))
    for doc, n, run, _ in windows:
        first[run] = min(first.get(run, (doc, n)), (doc, n))
    gone = {}
    for doc, n, run, places in windows:
        if first[run][0] < doc or first[run][0] == doc and n >= first[run][1] + size:
            gone.setdefault(doc, set()).update(places)
    return {doc: None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone.get(doc, ())) for doc, text in rows}


def test_repeated_lines_match_the_plain_rule(spark):
    draw = random.Random(1)
    rows = [(doc, "\n".join(draw.choice(["a b", "c", " c ", "d", "", "e", "f", "g\t"]) for _ in range(draw.randint(0, 14)))) for doc in range(90)]
    rows += [(100, None), (101, ""), (102, "x\n" * 3000)]
    # Clashing names: the input's own columns win.
    docs = spark.createDataFrame([(*r, "own", 5) for r in rows], "doc_id long, text string, gone string, n_lines int")
    got = remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "gone", "n_lines", "n_removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == plain_lines(rows, 3)


def test_token_counts_equal_whole_text_encoding(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " ", "Two words", "a  b   c\n\n  indented\n", "it's DON'T 12,345 !!??\n...\t--", "<|endoftext|> x<|startoftext|>y", "é é ́x ﬁ İ ΑΣ Σ",
             "word nbsp em \x1c!\x1c? \x85z", "長い文章 です。", "ab" * 3000, "long text " * 4000]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer = Tokenizer.from_file(path)
        got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=100).collect()
        for r in got:
            text = texts[r.doc_id] or ""
            n = len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100), (name, text[:30])


def plain_quality(text):
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.encode().split()]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed)


def test_quality_statistics_match_plain_counts(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\n", "a", "a a", "a a a", "a a a a", "a b c a b c", "é" * 10 + " # < >\n\n\tx\nx\n x", "\x0ba\x0bb c\x1cd"]
    texts += [draw.choice(["", "\n"]).join(draw.choice("abcdefgh") * draw.randint(1, 2) + draw.choice([" ", " ", "\n", "\t"]) for _ in range(draw.randint(1, 130))) for _ in range(80)]
    rows = [(i, t, draw.choice(["h1", "h2", None])) for i, t in enumerate(texts)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in got.collect()} == {i: plain_quality(t) for i, t in enumerate(texts)}


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    own = lambda doc, n: " ".join(f"w{doc}x{k}" for k in range(n))
    menu = own("menu", 60)
    rows = [(d, f"{own(d, 80)}\n{menu}\n{own(-d, 10)}", "site") for d in range(1, 30)]
    rows += [(40, f"{menu}\n{own(40, 55)}", "site"), (41, f"{menu.upper()} \n{own(41, 20)}", "site"), (42, menu, "other")]
    rows += [(50 + k, own("copy", 70), "site") for k in range(40)]  # copies of one text don't make its line boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in keep_good_documents(docs).collect()}
    assert kept == {**{d: f"{own(d, 80)}\n{own(-d, 10)}" for d in range(1, 30)}, 42: menu, **{50 + k: own("copy", 70) for k in range(40)}}
    assert {r.doc_id for r in quality_verdicts(docs).filter("kept").collect()} == set(kept)


def test_a_line_on_a_tenth_of_a_large_host_is_boilerplate(spark):
    own = lambda doc: " ".join(f"w{doc}x{k}" for k in range(60))
    rows = [(d, own(d) + ("\nAll rights reserved." if d % 10 == 0 else "\nSeen rarely." if d % 40 == 1 else ""), "site") for d in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in keep_good_documents(docs).collect()} == {d: text.removesuffix("\nAll rights reserved.") for d, text, _ in rows}
    assert {r.doc_id for r in quality_verdicts(docs).filter("n_boilerplate_words = 3").collect()} == set(range(0, 400, 10))


def plain_boilerplate(rows, least, share):
    """Words in lines that many different texts of a host have, per document."""
    tidy = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    texts, having = {}, {}
    for _, text, host in rows:
        texts.setdefault(host, set()).add(text)
        for line in {tidy(x) for x in (text or "").split("\n")} - {""}:
            having.setdefault((host, line), set()).add(text)
    common = {key for key, found in having.items() if len(found) >= max(least, share * len(texts[key[0]]))}
    return {doc: sum(len(tidy(x).split()) for x in (text or "").split("\n") if (host, tidy(x)) in common) for doc, text, host in rows}


def test_boilerplate_needs_a_number_and_a_share_of_a_hosts_texts(spark):
    draw = random.Random(3)
    lines = ["yes", " Yes\t", "no no", "", "all rights reserved", *(f"line {k}" for k in range(60))]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(0, 9))), draw.choice(["large"] * 9 + ["small", None])) for i in range(500)]
    rows += [(500, None, "large"), (501, "", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least, share in ((4, 0.0), (4, 0.08), (1, 0.12)):
        got = quality_verdicts(docs, least, share).collect()
        assert {r.doc_id: r.n_boilerplate_words for r in got} == plain_boilerplate(rows, least, share)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert not remove_repeated_lines(docs).collect() + quality_verdicts(docs).collect() + keep_good_documents(docs).collect()
