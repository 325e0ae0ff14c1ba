"""Archive folders of JSON files, the legacy Parquet layout, calendars and full typing."""

import datetime as dt
import json
import os

import pytest

from courtline.operators import games
from courtline.operators.box_lines import full_types, type_box_lines
from courtline.operators.schedule import day_calendar, season_manifest
from courtline.sources import read_legacy_seasons
from tests.rows import golden_box_lines, player


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_legacy_year_folders(spark, scratch):
    table = type_box_lines(golden_box_lines(spark)).drop("season")
    table.write.parquet(f"{scratch}/parquet/box_score/1996")
    table.limit(2).write.parquet(f"{scratch}/parquet/box_score/1997")
    got = sorted(tuple(r) for r in read_legacy_seasons(spark, f"{scratch}/parquet/box_score")
                 .groupBy("season").count().collect())
    assert got == [(1996, 11), (1997, 2)]


def test_day_calendar(spark):
    days = [r.day for r in day_calendar(spark, dt.date(2000, 2, 28), dt.date(2000, 3, 1)).collect()]
    assert days == [dt.date(2000, 2, 28), dt.date(2000, 2, 29), dt.date(2000, 3, 1)]
    assert day_calendar(spark, dt.date(2000, 3, 1), dt.date(2000, 2, 28)).count() == 0


def test_season_manifest(spark):
    got = [tuple(r) for r in season_manifest(spark, 1998, 2000).orderBy("season").collect()]
    assert got == [(1998, "1998-99", "player/player_bio_stats/1998.json"),
                   (1999, "1999-00", "player/player_bio_stats/1999.json"),
                   (2000, "2000-01", "player/player_bio_stats/2000.json")]


def test_full_types(spark):
    from pyspark.sql import functions as F

    text = golden_box_lines(spark).withColumn("fga", F.col("pts")).withColumn("plus_minus", F.lit("-4.0"))
    typed = full_types(type_box_lines(text))
    kinds = dict(typed.dtypes)
    assert kinds["fga"] == "int" and kinds["plus_minus"] == "int" and kinds["min"] == "int"
    assert {r.plus_minus for r in typed.collect()} == {-4}


def test_strict_build_raises(spark, data_root):
    from courtline.plans.games import build_box_scores_into

    root = os.path.join(data_root, "sf0.01")
    with pytest.raises(ValueError):
        build_box_scores_into(spark, root, "/nonexistent-never-written", strict=True)
