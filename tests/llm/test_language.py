import os

from pyspark.sql import functions as F

from tabsmith.llm import language
from tabsmith.llm.language import document_languages, grams, learn_profiles, predict_language


def test_grams_of_a_short_text():
    found, counts = grams("Ab, a!")
    a, b = ord("a"), ord("b")
    pair, triple = (lambda x, y: x << 21 | y | 1 << 62), (lambda x, y, z: x << 42 | y << 21 | z)
    expected = {
        a: 2, b: 1, pair(0, a): 2, pair(a, b): 1, pair(b, 0): 1, pair(a, 0): 1,
        triple(0, a, b): 1, triple(a, b, 0): 1, triple(0, a, 0): 1,
    }
    assert dict(zip(found.tolist(), counts.tolist())) == expected


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    share, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert share > 0.95 and 0 <= low <= high <= 1


def test_odd_rows(spark):
    rows = [(i, "le chat est là" if i % 2 else "the cat is here", "fr" if i % 2 else "en", 5) for i in range(40)]
    rows += [(50, None, "en", 1), (51, "", None, 1), (52, "12 !? \n", "fr", None), (None, "the cat", None, 2), (53, "漢字", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in document_languages(docs).collect()}
    assert [got[i].lang_pred for i in (50, 51, 52, 0, 1, None)] == ["und", "und", "und", "en", "fr", "en"]
    assert got[50].score == 0 and got[53].lang_pred in ("en", "fr")
    assert document_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in predict_language(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_copies_do_not_crowd_out_different_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "LEARN_FROM", 50)
    rows = [("en", "zzz")] * 5000 + [("en", f"the cat number {i} is here") for i in range(40)]
    profile = learn_profiles(spark.createDataFrame(rows, "lang string, text string"))["en"]
    assert profile.index(ord("t")) < profile.index(ord("z"))
