"""Toxicity of documents by multiple-instance learning.

Labels mark whole documents, but a toxic document usually holds only a few
toxic sentences.  Every sentence gets a probability from its words, and the
document's score is the noisy-or of its sentences: the probability that at
least one is toxic.  Training passes the document's error back through the
noisy-or to the sentences, so the weights learn which sentences are to blame
and the scorer can point at them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.shared import settled

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
# Word beginnings that count as features beside the whole word, so inflected forms share a weight.
STEMS = (4, 5, 6)
FEATURES = 1 << 20
# Log-odds of a sentence without telling words: a long clean document stays clean.
NEUTRAL = -14.0
WORDS_REMEMBERED = 100_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    names = [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]
    return [zlib.crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the telling features; all other features weigh nothing."""

    weights: dict[int, float]

    def sentence_scores(self, text: str, known: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, end, score) of sentences scored 0.5 or more."""
        clean, found, neutral = 0.0, [], float(np.logaddexp(0, NEUTRAL))
        for sentence in SENTENCE.finditer(text):
            logit = 0.0
            for word in set(WORD.findall(sentence[0].lower())):
                weight = known.get(word)
                if weight is None:
                    if len(known) >= WORDS_REMEMBERED:
                        known.clear()
                    weight = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
                logit += weight
            if logit:
                clean += float(np.logaddexp(0, NEUTRAL + logit))
                score = 1 / (1 + np.exp(-min(max(NEUTRAL + logit, -50), 50)))
                if score >= 0.5:
                    found.append((sentence.start(), sentence.end(), float(score)))
            else:
                clean += neutral
        return float(-np.expm1(-clean)), found


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sentence as its distinct hashed features, one list per document with -1 between sentences."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            features = []
            for sentence in SENTENCE.findall(text or ""):
                features += {f for word in set(WORD.findall(sentence.lower())) for f in word_features(word)}
                features.append(-1)
            rows.append(features)
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.int32()))],
                                         names=["toxic", "features"])


def _thinned(text: Column, most: int) -> Column:
    """Texts of over ``most`` characters as about so many, in sentences chosen by their hash."""
    # As the element of an array, the share is computed once for all sentences.
    some = F.transform(F.array(F.lit(1e6 * most) / F.length(text)), lambda share: F.filter(
        F.regexp_extract_all(text, F.lit(SENTENCE.pattern), F.lit(0)),
        lambda s: F.pmod(F.xxhash64(s), F.lit(1_000_000)) < share))[0]
    return F.when(F.length(text) > most, F.left(F.array_join(some, "."), F.lit(2 * most))).otherwise(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", sample_rows: int = 8000, sample_chars: int = 17_000_000,
                    document_chars: int = 100_000) -> DataFrame:
    """At most ``sample_rows`` distinct labelled texts, half of them from each label, to train on.

    Texts of every length are taken in the order of their hash, for each label up
    to the one that reaches half of ``sample_chars`` characters in all.  Longer
    texts than ``document_chars`` give sentences of about so many characters,
    so a few huge texts leave room for the others.  Only hashes, ids and lengths are joined and sorted; the texts of the chosen
    documents are fetched last.
    """
    half = sample_rows // 2
    texts = docs.where(F.col(text_column).isNotNull())
    named = settled(texts.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("copy"),
                                 F.least(F.length(text_column), F.lit(document_chars)).cast("long").alias("chars"))
                    .join(labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")), "id")
                    .where(F.col("toxic").isin(0, 1)).groupBy("toxic", "copy")
                    .agg(F.min("id").alias("id"), F.min("chars").alias("chars")))
    chosen = []
    for toxic, n in named.groupBy("toxic").count().collect():
        # Hashes are spread evenly, so this leaves about twice as many rows as are sorted.
        highest = min((1 << 63) - 1, int(2 * half / n * (1 << 64)) - (1 << 63))
        chosen.append(named.where((F.col("toxic") == toxic) & (F.col("copy") <= highest)).orderBy("copy").limit(half))
    earlier = Window.partitionBy("toxic").orderBy("copy").rowsBetween(Window.unboundedPreceding, -1)
    taken = reduce(DataFrame.union, chosen, named.limit(0)).withColumn("before", F.sum("chars").over(earlier))
    picked = F.broadcast(taken.where(F.coalesce("before", F.lit(0)) < sample_chars // 2))
    same = (texts[id_column] == picked["id"]) & (F.xxhash64(texts[text_column]) == picked["copy"])
    return (texts.join(picked, same).select(_thinned(texts[text_column], document_chars).alias("text"), picked["toxic"], picked["copy"])
            .dropDuplicates(["toxic", "copy"]).select("text", "toxic"))


def train(sample: DataFrame, rounds: int = 400, step: float = 0.5, sparsity: float = 2e-4) -> ToxicityModel:
    """Fit the sentence weights on a bounded sample of rows with ``text`` and ``toxic`` (0 or 1).

    Rows without text or label are left out.  Only features that are more
    frequent in toxic documents are fitted.  Without examples of both labels
    every document scores near zero.
    """
    usable = sample.select("text", "toxic").where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    found = usable.orderBy("text", "toxic").mapInArrow(_sentences, "toxic int, features array<int>").toArrow()
    labels, lists = found.column("toxic").to_numpy(), found.column("features").combine_chunks()
    del found
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if not len(flat) or not labels.any() or labels.all():
        return ToxicityModel({})
    ends = np.flatnonzero(flat < 0)
    sentence_doc = np.searchsorted(lists.offsets.to_numpy(), ends, "right") - 1
    sentence = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=-1) - 1)
    return ToxicityModel(_fit(labels, sentence_doc, sentence, flat[flat >= 0], rounds, step, sparsity))


def _fit(labels: np.ndarray, sentence_doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
         rounds: int, step: float, sparsity: float) -> dict[int, float]:
    """Gradient descent on the noisy-or likelihood with a soft threshold on the weights."""
    toxic = labels == 1
    # Each document counts once for a feature; a pair of both is one number here, which keeps the sort small.
    pairs = sentence_doc[sentence] * FEATURES + feature
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    of_toxic = toxic[pairs // FEATURES]
    pairs %= FEATURES
    seen = np.bincount(pairs[of_toxic], minlength=FEATURES) / toxic.sum()
    usual = np.bincount(pairs[~of_toxic], minlength=FEATURES) / (~toxic).sum()
    del pairs, of_toxic
    telling = np.flatnonzero((seen * toxic.sum() >= 3) & (seen > 3 * usual))
    place = np.full(FEATURES, -1)
    place[telling] = np.arange(len(telling))
    held = place[feature] >= 0
    sentence, column = sentence[held], place[feature[held]]
    weights, scale = np.zeros(len(telling)), np.full(len(telling), 1e-8)
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for _ in range(rounds):
        logit = NEUTRAL + np.bincount(sentence, weights[column], len(sentence_doc))
        chance = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        clean = np.bincount(sentence_doc, np.logaddexp(0, logit), len(labels))
        blame = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-12, 50)), 1.0) * balance
        slope = np.bincount(column, (blame[sentence_doc] * chance)[sentence], len(telling))
        scale += slope ** 2
        rate = step / np.sqrt(scale)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
    return {int(f): float(w) for f, w in zip(telling, weights) if w}


RESULT = "struct<score double, sentences array<struct<start int, end int, score double>>>"


def scored(text: Column, model: ToxicityModel) -> Column:
    """``score`` of each document (0 to 1) and its offending ``sentences``; null and empty texts score zero."""
    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for texts in columns:
            rows = [model.sentence_scores(t.as_py() or "", known) for t in texts]
            spans = [[{"start": a, "end": b, "score": s} for a, b, s in found] for _, found in rows]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in rows], pa.float64()), pa.array(spans, pa.list_(span))],
                names=["score", "sentences"])

    return _iterator_udf(of, RESULT)(text)


def _iterator_udf(function: Callable, result: str) -> Callable:
    function.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, result)
