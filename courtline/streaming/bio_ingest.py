"""Incremental bio ingest: keep one current row per (player, season) as listings arrive.

Each micro-batch appends the typed entries of its usable listing versions to
a log; the current table is the merge of the whole log by (player_id,
season), newest version first, computed when read.  Unusable bodies add nothing, so a truncated
or error copy never removes good rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import bios
from courtline.sources.raw import path_exists


class BioIngest:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        entries = bios.bio_entries(bios.decode_bios(batch.select("listing", "season", "stored_at", "body")))
        entries.write.mode("overwrite").parquet(f"{self.root}/entries/batch_id={batch_id}")

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def run(self, stream: DataFrame) -> None:
        self.start(stream).awaitTermination()

    def table(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.root}/entries"):
            return None
        return bios.merge_player_seasons(None, spark.read.parquet(f"{self.root}/entries").drop("batch_id"))
