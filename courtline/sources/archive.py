"""The document archive as JSON Lines, and publishing finished tables.

The archive keeps one record per key, the payload with the latest write time,
partitioned by season (the key's second segment).  Many small documents are
stored as a few large files instead of one object per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.sources.seasons import cluster_by_season, has_data
from courtline.workspace import new_work_dir

# Write times keep their microseconds, so the newer of two close payloads wins.
TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("stored_at", T.TimestampNTZType()),
    T.StructField("season", T.StringType()),
])


def _latest_per_key(df: DataFrame) -> DataFrame:
    """One row per key with the greatest stored_at; rows equal in both are copies."""
    newest = F.max(F.struct("stored_at", "payload", "season")).alias("v")
    return df.groupBy("key").agg(newest).select("key", "v.payload", "v.stored_at", "v.season")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: key, payload, stored_at and season (text)."""
    return spark.read.schema(ARCHIVE_SCHEMA).options(**TIME_FORMAT).json(path)


def archive_payloads(docs: DataFrame, path: str) -> None:
    """Merge (path, stored_at, body) rows into the archive at ``path``.

    A key already archived keeps whichever payload is newer, so rerunning with
    rows already stored changes nothing.  Only the seasons touched by ``docs``
    are rewritten; keys without a season form a group of their own.
    """
    spark = docs.sparkSession
    incoming = docs.select(
        F.col("path").alias("key"),
        F.col("body").alias("payload"),
        "stored_at",
        F.nullif(F.get(F.split("path", "/"), 1), F.lit("")).alias("season"),
    )
    archived = has_data(spark, path)
    if archived:
        # A list of seasons lets the scan skip the folders of all others.
        touched = [r.season for r in incoming.select("season").distinct().collect()]
        named = F.col("season").isin([s for s in touched if s is not None])
        current = read_archive(spark, path).where(named | F.col("season").isNull() if None in touched else named)
        incoming = incoming.unionByName(current)
    merged = _latest_per_key(incoming)
    if archived:
        # Records read from the archive are kept elsewhere while its seasons are replaced.
        staging = new_work_dir(spark, "archive-stage")
        merged.write.options(**TIME_FORMAT).partitionBy("season").json(staging)
        merged = read_archive(spark, staging)
    (cluster_by_season(merged).write.mode("overwrite").options(**TIME_FORMAT)
     .option("partitionOverwriteMode", "dynamic").partitionBy("season").json(path))


def compare_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per season, the rows of a table and of its copy; a season whose content differs is an error.

    The content is the sum of all rows' hashes, so neither their order nor their
    files matter, but a changed value and a row stored twice do.
    """
    # A row's hash skips nulls, so their places are hashed too.
    row = F.xxhash64(*source.columns, F.array(*[F.isnull(c) for c in source.columns])).cast("decimal(20,0)")
    rows = source.select("season", F.lit(False).alias("copied"), row.alias("content")).union(
        target.select("season", F.lit(True), -row))
    seasons = rows.groupBy("season").agg(
        F.count_if(~F.col("copied")).alias("source_rows"), F.count_if("copied").alias("target_rows"),
        F.sum("content").alias("difference")).collect()
    changed = [r.season for r in seasons if r.source_rows != r.target_rows or r.difference != 0]
    if changed:
        raise ValueError(f"the copy differs from its source in seasons {sorted(changed, key=str)}")
    return source.sparkSession.createDataFrame(
        [r[:3] for r in seasons], f"season {source.schema['season'].dataType.simpleString()}, source_rows long, target_rows long")


def publish_dataset(spark: SparkSession, source: str, target: str, replace: bool = False) -> DataFrame:
    """Copy one season-partitioned Parquet table to ``target``, keeping its layout.

    An existing target is refused unless ``replace`` is set, which replaces
    exactly the seasons being published.  A target season that the source no
    longer has is refused too, since the result would not equal the source.
    Write errors propagate, and a copy whose content differs is an error too.
    Returns per-season row counts at source and target.
    """
    src = spark.read.parquet(source)
    writer = src.write.partitionBy("season")
    if replace:
        if has_data(spark, target):
            left = spark.read.parquet(target).select("season").distinct().join(
                src.select("season").distinct(), "season", "left_anti").collect()
            if left:
                raise ValueError(f"{target} holds seasons that {source} lacks: {sorted(r.season for r in left)}")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("error")
    writer.parquet(target)
    return compare_copy(src, spark.read.parquet(target))
