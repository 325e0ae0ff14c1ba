"""Archived games per game day, counted as documents stream in, late ones included.

Every batch stores its distinct pairs of game day and game id.  Pairs that come
again in a later batch are counted once when the counts are read, so the stream
itself keeps no state that would grow with the games ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.paths import game_day_from_path, game_id_from_path, is_game_json
from courtline.sources.raw import path_exists


class GamesPerDayStream:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        pairs = batch.dropDuplicates(["game_day", "game_id"])
        pairs.write.mode("overwrite").parquet(f"{self.root}/pairs/batch_id={batch_id}")

    def start(self, stream: DataFrame):
        pairs = (stream.select("path").where(is_game_json("path"))
                 .select(game_day_from_path("path").alias("game_day"),
                         game_id_from_path("path").alias("game_id")))
        return (pairs.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def run(self, stream: DataFrame) -> None:
        self.start(stream).awaitTermination()

    def counts(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.root}/pairs"):
            return spark.createDataFrame([], "game_day date, games bigint")
        pairs = spark.read.parquet(f"{self.root}/pairs").dropDuplicates(["game_day", "game_id"])
        return pairs.groupBy("game_day").agg(F.count(F.lit(1)).alias("games"))
