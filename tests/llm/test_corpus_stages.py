"""Stages of the corpus pipeline on small made-up documents."""

import os

import pytest

pytest.importorskip("workforce.llm")

import corpus_pipeline
from corpus_pipeline import near_duplicates
from workforce.llm.pieces import decode_pieces

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def own(name, n=60):
    return " ".join(f"{name}{k}" for k in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"site{i % 2}", len(t or "")) for i, t in texts.items()], COLUMNS)


def texts_of(df):
    rows = df.collect()
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"] and all(r.n_chars == len(r.text) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_quality_stage_rejects_junk_and_keeps_clean_documents(spark):
    clean = {i: own(f"w{i}x") for i in range(6)}
    assert texts_of(corpus_pipeline.quality_rules(spark, documents(spark, clean | {10: None, 11: "", 12: "too short", 13: "again " * 90}), "")) == clean


def test_line_stage_removes_repeated_runs_and_empty_documents(spark):
    run = "\n".join(own(f"line{k}x", 5) for k in range(3))
    docs = {1: f"first\n{run}", 2: f"{run}\nsecond", 3: run, 4: "alone"}
    assert texts_of(corpus_pipeline.line_dedup(spark, documents(spark, docs), "")) == {1: docs[1], 2: "second", 4: "alone"}


def test_mixing_stage_keeps_about_half_of_the_words(spark):
    docs = {i: own(f"w{i}x", 20 + i % 30) for i in range(900)}
    kept = texts_of(corpus_pipeline.mix_sources(spark, documents(spark, docs), ""))
    assert kept.items() <= docs.items()
    assert abs(sum(len(t.split()) for t in kept.values()) / sum(len(t.split()) for t in docs.values()) - 0.5) < 0.06


def test_all_stages_in_order(spark, tmp_path):
    run = "\n".join(own(f"line{k}x", 5) for k in range(3))
    docs = {i: own(f"w{i}x", 80) for i in range(40)} | {50: own("w1x", 80) + " more", 51: "junk", 52: None, 53: f"{own('y')}\n{run}", 54: f"{own('z')}\n{run}"}
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    got = {r.doc_id: r.text for r in decode_pieces(encoded, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    assert got and got.items() <= ({i: t for i, t in docs.items() if i < 50} | {53: docs[53], 54: own("z")}).items()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "mixing", "encoding"]


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark):
    rows = [(1, own("a")), (2, own("a") + " more"), (3, own("b")), (3, own("b")), (4, own("c")), (None, own("d")), (None, own("e")), (None, own("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[2], *rows[4:7]], key=str)
    assert sorted(map(tuple, near_duplicates(spark, docs.filter("doc_id in (1, 2, 4)"), "").collect())) == [rows[0], rows[4]]
