"""Each corpus operator applied to the tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import chat_repair, compression_language, packing, prefix_bpe, secret_scan, toxicity, url_filter
from courtline.llm.embedding_dedup import near_duplicate_vectors
from courtline.llm.simhash_dedup import hex_fingerprint, near_duplicate_documents
from courtline.llm.suffix_dedup import without_repeats

# Which parts of the web the crawl keeps.
URL_RULES = [
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_fold(folds: int) -> Column:
    """Assigns documents to folds by a checksum of their id, so a test fold stays the same on every run."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, as groups."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that occur elsewhere."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                                        F.sha2("cut.kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in four bits or fewer, as groups."""
    found = near_duplicate_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", hex_fingerprint(F.col("fingerprint")))


def toxic_documents(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Toxicity of each document, learnt from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_sample(docs.where(id_fold(folds) != 0), labels))
    scored = docs.select("doc_id", (id_fold(folds) == 0).alias("held_out"),
                         toxicity.scored(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.sentences")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents as pieces of token sequences of 2,048 ids."""
    return packing.packed(spark.read.parquet(f"{root}/documents.parquet"),
                          tokenizer_file("byte_bpe_50k.json", tokenizers))


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of each document with checksums of its ids and its decoded text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = prefix_bpe.encoded(F.col("text"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_tokens", F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"))


def chat_format(spark: SparkSession, root: str) -> DataFrame:
    """Conversations with repaired roles, rendered turn by turn."""
    return chat_repair.repaired_turns(spark.read.parquet(f"{root}/conversations.parquet"))


def document_languages(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Language of each document, learnt outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = compression_language.learn(docs.where(id_fold(folds) != 1))
    found = compression_language.identified(F.col("text"), model)
    return docs.select("doc_id", (id_fold(folds) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.accepted")


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which page urls to keep, by rule or by the character models."""
    return url_filter.judged_urls(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document; a source is an owner, and equal texts count as one repository."""
    found = secret_scan.scan(spark.read.parquet(f"{root}/documents.parquet"), owner="source")
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size("certain") - F.size(F.array_remove(kinds, kind.name))).cast("long").alias(f"n_{kind.name}")
              for kind in secret_scan.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(F.col("certain")), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
