"""Toxicity scores on made-up sentences and on labelled documents that training has not seen."""

import os
import random

from pyspark.sql import functions as F

from courtline.llm.queries import toxic_documents
from courtline.llm.toxicity import labelled_sample, scored, train

SCHEMA = "doc_id long, text string, toxic int, score string, sentences int"


def made_up(n, seed):
    """Made-up documents: a toxic one holds one sentence with a made-up insult."""
    rng = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(200)]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randrange(1, 30))]
        if i % 2:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(["grumblefool", "snotgoblin"])
        rows.append((i, ". ".join(sentences), i % 2, "clash", 0))
    return rows


def test_finds_the_offending_sentence(spark):
    model = train(spark.createDataFrame(made_up(400, 1) + [(900, None, 1, "", 0), (901, "x", None, "", 0)], SCHEMA))
    rows = made_up(100, 2)
    found = spark.createDataFrame(rows, SCHEMA).select("text", "toxic", scored(F.col("text"), model).alias("found")).collect()
    for row in found:
        assert (row.found.score >= 0.5) == bool(row.toxic)
        parts = [row.text[s.start:s.end] for s in row.found.sentences]
        assert len(parts) == row.toxic and all("grumblefool" in p or "snotgoblin" in p for p in parts)


def test_odd_texts(spark):
    model = train(spark.createDataFrame(made_up(400, 1), SCHEMA))
    texts = [None, "", " ", "...", "clean words " * 200_000, "clean words. " * 100_000 + "grumblefool", "GRUMBLEFOOL\n"]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    scores = {r.doc_id: r.s for r in df.select("doc_id", scored(F.col("text"), model)["score"].alias("s")).collect()}
    assert [scores[i] >= 0.5 for i in range(len(texts))] == [False] * 5 + [True] * 2
    assert all(0 <= s <= 1 for s in scores.values())


def test_without_examples_nothing_is_toxic(spark):
    for rows in ([], [r for r in made_up(50, 3) if r[2] == 1], [r for r in made_up(50, 3) if r[2] == 0]):
        model = train(spark.createDataFrame(rows, SCHEMA))
        assert spark.createDataFrame(made_up(6, 4), SCHEMA).where(scored(F.col("text"), model)["score"] >= 0.5).count() == 0


def test_samples_are_bounded_and_hold_each_text_once(spark):
    rows = made_up(60, 5) + [(500 + i, "the same text", 0, "clash", 0) for i in range(200)] + [(None, None, 1, "", 0)]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    texts = [r.text for r in labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic"), sample_rows=40).collect()]
    assert len(texts) == len(set(texts)) == 40
    whole = labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert sorted((r.text, r.toxic) for r in whole.collect()) == sorted({(r[1], r[2]) for r in rows if r[1]})
    assert labelled_sample(docs.where("false"), docs.select("doc_id", "toxic")).collect() == []


def test_long_documents_are_trained_on(spark):
    """Every toxic document is long here; all are made up."""
    rows = [(i, text + ". wax wbx wcx" * 1000 * toxic, toxic, "clash", 0) for i, text, toxic, *_ in made_up(60, 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", "toxic")
    whole = labelled_sample(docs.drop("toxic"), labels).collect()
    assert sorted((r.text, r.toxic) for r in whole) == sorted((r[1], r[2]) for r in rows)
    part = [r.text for r in labelled_sample(docs.drop("toxic"), labels, sample_chars=100_000).collect() if r.toxic]
    assert 50_000 <= sum(map(len, part)) < 50_000 + max(map(len, part))


def test_huge_documents_leave_room_for_others(spark):
    """Six of the toxic documents are huge; all are made up."""
    huge = "wax wbx wcx. wdx wex. " * 100_000
    rows = [(i, str(i) + text + huge * (i < 12) * toxic, toxic, "clash", 0) for i, text, toxic, *_ in made_up(200, 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    part = labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic"), sample_chars=2_000_000, document_chars=20_000)
    texts = [r.text for r in part.collect() if r.toxic]
    assert len(texts) == 100 and max(map(len, texts)) <= 40_000


def test_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = toxic_documents(spark, root).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = [r for r in rows if r.toxic == 1 and r.predicted == 1]
    flagged, toxic = sum(r.predicted for r in rows), sum(r.toxic == 1 for r in rows)
    assert toxic and len(right) / toxic > 0.9 and len(right) / flagged > 0.9
