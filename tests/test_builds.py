"""Properties of the written tables: bio files ordered by player, seasons replaced exactly."""

import glob
import os

import pyarrow.parquet as pq

from courtline.plans.bios import build_player_bios_into
from courtline.plans.games import build_box_scores_into
from courtline.sources.seasons import write_seasons


def test_bio_files_are_ordered_by_player(spark, data_root, scratch):
    build_player_bios_into(spark, os.path.join(data_root, "sf0.01"), scratch)
    files = glob.glob(f"{scratch}/player_bios/season=*/*.parquet")
    assert files
    for f in files:
        ids = pq.read_table(f, columns=["player_id"]).column("player_id").to_pylist()
        present = [i for i in ids if i is not None]
        assert present == sorted(present)
        assert ids[:len(present)] == present


def test_box_rebuild_of_a_range_keeps_other_seasons(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    full = build_box_scores_into(spark, root, scratch, 1996, 2018)
    before = {r.season: r["count"] for r in full.groupBy("season").count().collect()}
    again = build_box_scores_into(spark, root, scratch, 2000, 2001)
    after = {r.season: r["count"] for r in again.groupBy("season").count().collect()}
    assert after == before
    assert spark.read.parquet(f"{scratch}/rejects").count() > 0


def test_bio_order_holds_across_files(spark, scratch):
    rows = spark.range(2000).selectExpr("cast(1999 - id as int) as player_id", "2000 as season")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_seasons(rows, f"{scratch}/t", mode="replace", cluster=["player_id"], in_order=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(f"{scratch}/t/season=2000/*.parquet"))
    assert len(files) > 1
    assert [r.player_id for f in files for r in spark.read.parquet(f).collect()] == list(range(2000))
