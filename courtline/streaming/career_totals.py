"""Running career totals per player id, kept current as game documents stream in.

Each micro-batch is first taken in by the box-score ingest, which keeps every
accepted document version in its decoded log.  For the paths the batch
touched, the batch then computes per player the contributions of the new
version minus those of the version it replaces, and appends these signed
deltas to a log, one folder per batch id.  A refetched path therefore counts
only its latest version even if the older one arrived first, and the work per
batch grows with the batch, not with the history.  Totals are sums of deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.casts import lenient_int
from courtline.sources.raw import path_exists
from courtline.streaming.game_ingest import GameIngest


def contributions(versions: DataFrame, sign: int) -> DataFrame:
    """Per player: signed line count, points and counted points of the given versions."""
    usable = F.col("reason").isNull() & F.col("all_star").isNull()
    lines = versions.where(usable).select(F.explode("players").alias("p"))
    pts = lenient_int(F.col("p")["PTS"])
    return lines.select(
        lenient_int(F.col("p")["PLAYER_ID"]).alias("player_id"),
        F.lit(sign).cast("bigint").alias("d_lines"),
        (F.coalesce(pts, F.lit(0)) * sign).cast("bigint").alias("d_pts"),
        F.when(pts.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("d_counted"))


class CareerTotalsStream:
    """``<root>/ingest`` holds the decoded version log; ``<root>/deltas`` the signed deltas."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.ingest = GameIngest(f"{self.root}/ingest", publish=False)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seasons = self.ingest.process_batch(batch, batch_id)
        if not seasons:
            return
        log = self.ingest.versions(spark, seasons)
        new = log.where(F.col("batch_id") == batch_id)
        earlier = log.where(F.col("batch_id") < batch_id).join(new.select("path"), "path", "left_semi")
        replaced = earlier.join(
            earlier.groupBy("path").agg(F.max("stored_at").alias("stored_at")), ["path", "stored_at"], "left_semi")
        deltas = (contributions(new, 1).unionByName(contributions(replaced, -1))
                  .groupBy("player_id").agg(*[F.sum(c).alias(c) for c in ("d_lines", "d_pts", "d_counted")]))
        deltas.write.mode("overwrite").parquet(f"{self.root}/deltas/batch_id={batch_id}")

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def run(self, stream: DataFrame) -> None:
        self.start(stream).awaitTermination()

    def totals(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.root}/deltas"):
            return spark.createDataFrame([], "player_id int, lines bigint, pts bigint")
        d = spark.read.parquet(f"{self.root}/deltas")
        agg = d.groupBy("player_id").agg(F.sum("d_lines").alias("lines"), F.sum("d_pts").alias("p"),
                                         F.sum("d_counted").alias("c"))
        return (agg.where(F.col("lines") > 0)
                .select("player_id", F.col("lines").cast("bigint"),
                        F.when(F.col("c") > 0, F.col("p")).cast("bigint").alias("pts")))
