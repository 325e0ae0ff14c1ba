"""All stages on made-up documents in two made-up languages; the insults are made up too."""

import random

import corpus_pipeline
from courtline.llm.suffix_dedup import without_repeats

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    rng = random.Random(11)
    words = {lang: ["".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(300)]
             for lang, letters in (("aa", "abdeghikl"), ("bb", "mnoprstuvz"))}
    sentence = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    texts = []
    for i in range(160):
        lang = "ab"[i % 2] * 2
        parts = [sentence(lang, 12) for _ in range(12)]
        if i % 4 == 0:
            parts[rng.randrange(12)] += " grumblefool snotgoblin"
        texts.append((". ".join(parts), lang, int(i % 4 == 0)))
    passage = sentence("aa", 55)[:330]
    texts += [(sentence("aa", 90) + ". " + passage + ". " + sentence("aa", 90), "aa", 0) for _ in range(3)]
    texts += [texts[1], texts[1], (None, None, 0), ("", "aa", 0), ("12 34 !", "bb", 0)]
    return [(i, t, lang, "s", len(t or "")) for i, (t, lang, _) in enumerate(texts)], [x for *_, x in texts], passage


def test_every_stage(spark, scratch):
    rows, toxic, passage = made_up_documents()
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs.where("doc_id < 0").transform(lambda none: stage(spark, none, scratch)).collect()
        docs = corpus_pipeline.written(stage(spark, docs, scratch), name)
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {i for i, x in enumerate(toxic) if not x}
    assert set(kept["toxicity"]) == clean
    assert set(kept["language"]) == {i for i in clean if any(c.isalpha() for c in rows[i][1] or "")}
    assert set(kept["near_duplicates"]) == set(kept["language"]) - {163, 164}
    for i in (160, 161, 162):
        assert passage in kept["near_duplicates"][i].text and passage[20:-20] not in kept["repeats"][i].text
        assert kept["repeats"][i].n_chars == len(kept["repeats"][i].text) > 500
    assert set(kept["packing"]) == set(kept["repeats"])
    longer = without_repeats(spark.createDataFrame(rows[160:163], COLUMNS)).select("cut.n_removed").collect()
    assert [r.n_removed for r in longer] == [0, 0, 0]
