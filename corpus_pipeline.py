"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Toxic documents
go, then documents in no recognisable language, then all but one of each group
of near duplicates; passages that still repeat are cut out of the texts, and
what is left is packed into token sequences.

Null and empty texts, repeated rows and empty tables pass through every stage
without an error.  Texts without a letter have no language and go with the
second stage.

Every stage sets ``spark.sql.execution.arrow.maxRecordsPerBatch`` of the session
to ``TEXTS_AT_ONCE``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import compression_language, packing, toxicity
from courtline.llm.queries import tokenizer_file
from courtline.llm.shared import written
from courtline.llm.simhash_dedup import without_near_duplicates
from courtline.llm.suffix_dedup import readable, without_repeats


# Passages of about 50 words have more UTF-8 bytes than this in all the languages of the corpus.
REPEAT_BYTES = 200
# Rows per batch sent to Python.  Spark's usual 10,000 are meant for short rows; so many texts are held
# several times over by the executor and its Python workers.
TEXTS_AT_ONCE = 1000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with batches of at most ``TEXTS_AT_ONCE`` rows, also when its result is computed later."""
    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return prepared


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    return docs.where(toxicity.scored(F.col("text"), model)["score"] < 0.5)


@in_small_batches
def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that one language clearly compresses best."""
    model = compression_language.learn(docs)
    return docs.where(compression_language.identified(F.col("text"), model)["accepted"])


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return without_near_duplicates(docs)


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of ``REPEAT_BYTES`` or more that occur more than once.

    No copy of such a passage stays: it is boilerplate, wherever it stands first.
    """
    cut = without_repeats(docs, length=REPEAT_BYTES).select("row.*", readable(F.col("cut.kept")).alias("left_text"))
    changed = {"text": F.col("left_text"), "n_chars": F.length("left_text").cast("long")}
    return cut.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is kept as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
