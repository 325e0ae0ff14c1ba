"""Jobs called with explicit parameters agree with filtering their general results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from courtline.plans import games, schedule


def test_manifest_for_a_given_run_date(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    manifest = schedule.game_manifest(spark, root)
    day = manifest.groupBy("game_date").count().orderBy(F.desc("count"), "game_date").first().game_date
    got = schedule.yesterday_game_manifest(spark, root, run_date=day + dt.timedelta(days=1))
    want = manifest.where(F.col("game_date") == day).select("game_date", "game_id", "season_label", "key")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert schedule.yesterday_game_manifest(spark, root, run_date=dt.date(1900, 1, 2)).count() == 0


def test_late_arrivals_lag_is_a_threshold(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    three = games.late_arrivals(spark, root, 3)
    ten = games.late_arrivals(spark, root, 10)
    keys = lambda df: sorted((r.path, r.stored_at) for r in df.select("path", "stored_at").collect())
    assert keys(ten) == keys(three.where(F.col("lag_hours") >= 240))
    assert ten.count() > 0
