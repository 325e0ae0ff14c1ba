"""Incremental box-score ingest from a stream of stored game documents.

Each micro-batch keeps, per path, only versions newer than any taken before,
decodes them once and appends the decoded rows to a log.  The box table is
the log resolved to the latest version of every path, so a refetched path
replaces its earlier lines whenever it arrives, an exact repeat changes
nothing, and a late row is still taken.  After every batch the seasons it
touched are rewritten in the published box table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.paths import is_game_json, season_from_path
from courtline.operators import games
from courtline.operators.versions import latest_versions
from courtline.schemas import BOX_NAMES
from courtline.sources.raw import path_exists
from courtline.sources.seasons import write_seasons


class GameIngest:
    """Box-score ingest state kept under one folder.

    ``<root>/classified``  decoded document versions, by season and then batch id
    ``<root>/box_scores``  the published, season-partitioned box table
    ``<root>/rejects``     documents that cannot be used, by season
    ``<root>/_checkpoint`` the streaming checkpoint
    """

    def __init__(self, root: str, home_first: bool = True, publish: bool = True):
        self.root = root.rstrip("/")
        self.home_first = home_first
        self.publish_table = publish

    @property
    def classified_path(self) -> str:
        return f"{self.root}/classified"

    @property
    def table_path(self) -> str:
        return f"{self.root}/box_scores"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _classified(self, spark: SparkSession, before: int | None = None, seasons=None) -> DataFrame | None:
        """The decoded log, pruned to earlier batches and to the given seasons by folder."""
        if not path_exists(spark, self.classified_path):
            return None
        df = spark.read.parquet(self.classified_path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if seasons is not None:
            known = [s for s in seasons if s is not None]
            wanted = F.col("season").isin(known)
            if len(known) < len(list(seasons)):
                wanted = wanted | F.col("season").isNull()
            df = df.where(wanted)
        return df

    def current(self, spark: SparkSession, seasons=None) -> DataFrame | None:
        """The classified rows of the latest version of every path taken so far.

        A season list is applied before resolving versions; the season is a
        function of the path, so this is exact.
        """
        classified = self._classified(spark, seasons=seasons)
        if classified is None:
            return None
        # A version is taken only when newer than every earlier one and a replayed
        # batch rewrites its own folder, so (path, stored_at) occurs once in the log.
        newest = classified.groupBy("path").agg(F.max("stored_at").alias("stored_at"))
        return classified.join(newest, ["path", "stored_at"], "left_semi")

    def versions(self, spark: SparkSession, seasons=None) -> DataFrame | None:
        """Every accepted document version (with its batch id), pruned to the given seasons."""
        return self._classified(spark, seasons=seasons)

    def process_batch(self, batch: DataFrame, batch_id: int) -> list:
        """Take in one micro-batch; returns the seasons its documents belong to."""
        spark = batch.sparkSession
        raw = batch.select("path", "stored_at", "body").where(is_game_json("path"))
        seasons = [r[0] for r in raw.select(season_from_path("path")).distinct().collect()]
        docs = latest_versions(raw, "path")
        taken = self._classified(spark, before=batch_id, seasons=seasons)
        if taken is not None:
            seen = taken.groupBy("path").agg(F.max("stored_at").alias("_seen"))
            docs = (docs.join(seen, "path", "left")
                    .where(F.col("_seen").isNull() | (F.col("stored_at") > F.col("_seen")))
                    .drop("_seen"))
        classified = games.classify_games(games.decode_games(docs), self.home_first).withColumn("batch_id", F.lit(batch_id))
        # A replayed batch rewrites exactly its own (season, batch id) folders.
        (classified.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season", "batch_id").parquet(self.classified_path))
        # The batch's versions belong to the seasons of its raw paths.
        if seasons and self.publish_table:
            self.publish(spark, seasons, f"{self.root}/_staging/batch_id={batch_id}")
        return seasons

    def publish(self, spark: SparkSession, seasons, staging: str | None = None) -> None:
        """Rewrite the given seasons of the box table and its rejects from the resolved log.

        The lines are resolved once into ``staging``; a replayed batch rewrites
        the same staging folder.
        """
        current = self.current(spark, seasons)
        named = [s for s in seasons if s is not None]
        write_seasons(games.player_lines(current), self.table_path, mode="replace",
                      seasons=named, cluster=["game_id"], staging=staging)
        write_seasons(games.game_rejects(current), self.rejects_path, mode="replace", seasons=named,
                      staging=staging and f"{staging}-rejects")

    def start(self, stream: DataFrame, available_now: bool = True):
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run(self, stream: DataFrame) -> None:
        """Take everything that has arrived, then stop."""
        self.start(stream).awaitTermination()

    def table(self, spark: SparkSession) -> DataFrame:
        """The box table as published so far."""
        if not path_exists(spark, self.table_path):
            return spark.createDataFrame([], games_schema())
        return spark.read.parquet(self.table_path).select(*BOX_NAMES, "season")

    def rejects(self, spark: SparkSession) -> DataFrame:
        current = self.current(spark)
        return games.game_rejects(current) if current is not None else None


def games_schema():
    from courtline.schemas import BOX_TABLE
    return BOX_TABLE
