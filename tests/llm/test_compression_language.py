"""Languages of made-up texts and of documents that the dictionaries have not seen."""

import os
import random

from pyspark.sql import functions as F

from courtline.llm.compression_language import identified, learn
from courtline.llm.queries import document_languages

SCHEMA = "doc_id long, text string, lang string, score string, margin int"


def made_up(n, seed):
    """Texts in two made-up languages with words of their own."""
    rng = random.Random(seed)
    words = {"aa": [a + b for a in ("ba", "do", "ki", "lu") for b in ("ran", "mel", "sip", "tov")],
             "bb": [a + b for a in ("sch", "pfl", "zw", "gr") for b in ("eich", "umpf", "ort", "aug")]}
    return [(i, " ".join(rng.choices(words["ab"[i % 2] * 2], k=rng.randrange(10, 120))), "ab"[i % 2] * 2, "clash", 0)
            for i in range(n)]


def test_made_up_languages(spark):
    model = learn(spark.createDataFrame(made_up(100, 1) + [(900, None, "aa", "", 0), (901, "12", "cc", "", 0),
                                                           (902, "text", None, "", 0)], SCHEMA))
    df = spark.createDataFrame(made_up(60, 2), SCHEMA).select("lang", identified(F.col("text"), model).alias("found"))
    assert all(r.found.lang == r.lang and r.found.accepted and 0 <= r.found.score <= 1 for r in df.collect())


def test_a_rare_language_leaves_the_others_their_dictionaries(spark):
    """One short document in a made-up third language, and one of a single letter."""
    rare = "vyx qoz nuw jyk vyx zoq wun kyj qoz jyk nuw vyx"
    odd = [(900, rare, "cc", "", 0), (901, "é", "dd", "", 0)]
    usual, model = (learn(spark.createDataFrame(made_up(400, 1) + more, SCHEMA)) for more in ([], odd))
    assert {k: model.dictionaries[k] for k in ("aa", "bb")} == usual.dictionaries
    assert min(map(len, usual.dictionaries.values())) > 10_000
    texts = made_up(60, 2) + [(60, "qoz vyx jyk nuw kyj wun", "cc", "", 0)]
    df = spark.createDataFrame(texts, SCHEMA).select("lang", identified(F.col("text"), model).alias("found"))
    assert all(r.found.lang == r.lang and r.found.accepted for r in df.collect())


def test_copies_of_a_text_count_once(spark):
    copies = [(1000 + i, text, lang, "", 0) for _, text, lang, *_ in made_up(20, 3) for i in range(300)]
    model, usual = (learn(spark.createDataFrame(made_up(100, 1) + more, SCHEMA)) for more in (copies, made_up(20, 3)))
    assert model == usual


def test_odd_texts(spark):
    model = learn(spark.createDataFrame(made_up(100, 1), SCHEMA))
    texts = [None, "", " 12 !\n", "baran domel " * 100_000, "é"]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = [r.f for r in df.orderBy("doc_id").select(identified(F.col("text"), model).alias("f")).collect()]
    assert [f.lang for f in found[:4]] == ["und", "und", "und", "aa"] and found[4].lang in ("aa", "bb")
    assert [f.accepted for f in found[:4]] == [False, False, False, True]


def test_nothing_learnt(spark):
    none = spark.createDataFrame([], SCHEMA)
    df = spark.createDataFrame(made_up(4, 2), SCHEMA)
    assert {r.f.lang for r in df.select(identified(F.col("text"), learn(none)).alias("f")).collect()} == {"und"}
    assert none.select(identified(F.col("text"), learn(none))).collect() == []


def test_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    given = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, root).where("held_out").join(given, "doc_id").where("lang is not null and lang_pred != 'und'")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
