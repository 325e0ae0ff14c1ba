"""Streaming jobs over the raw tables: each run takes every row that has arrived, then stops.

A job given the same ``out`` folder again goes on where it stopped and takes
only what has arrived since; by default it starts anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.plans.bios import _UPSERT
from courtline.plans.sqlparts import BUILT_LINES_CTE
from courtline.sources.raw import stream_table
from courtline.streaming.bio_ingest import BioIngest
from courtline.streaming.career_totals import CareerTotalsStream
from courtline.streaming.game_ingest import GameIngest
from courtline.streaming.games_per_day import GamesPerDayStream
from courtline.workspace import new_work_dir


def incremental_game_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the stored game documents as a stream into the box table."""
    ingest = GameIngest(out or new_work_dir(spark, "game-ingest"))
    ingest.run(stream_table(spark, root, "game_files"))
    return ingest.table(spark).select("game_id", "player_id", "season", "pts")


def streaming_career_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Career lines and points per player id, kept current as documents stream in."""
    job = CareerTotalsStream(out or new_work_dir(spark, "career-stream"))
    job.run(stream_table(spark, root, "game_files"))
    return job.totals(spark)


def streaming_games_per_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct archived games per game day as documents stream in."""
    job = GamesPerDayStream(out or new_work_dir(spark, "games-per-day"))
    job.run(stream_table(spark, root, "game_files"))
    return job.counts(spark)


def incremental_bio_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest bio listings as a stream, keeping one current row per player and season."""
    ingest = BioIngest(out or new_work_dir(spark, "bio-ingest"))
    ingest.run(stream_table(spark, root, "bio_docs"))
    return ingest.table(spark).select("player_id", "season", "games_played", "stored_at")


INCREMENTAL_GAME_INGEST_SQL = f"""WITH {BUILT_LINES_CTE}
SELECT game_id, player_id, season, pts FROM built_lines"""

STREAMING_CAREER_TOTALS_SQL = f"""WITH {BUILT_LINES_CTE}
SELECT player_id, count(*) AS lines, sum(pts)::BIGINT AS pts FROM built_lines GROUP BY player_id"""

STREAMING_GAMES_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT
             TRY_CAST(split_part(path, '/', 3) || '-' || split_part(path, '/', 4) || '-'
                      || split_part(path, '/', 5) AS DATE) AS game_day,
             regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)-', 1) AS game_id
           FROM game_files WHERE path LIKE '%.json')
SELECT game_day, count(*) AS games FROM d GROUP BY game_day"""

INCREMENTAL_BIO_INGEST_SQL = f"""WITH {_UPSERT}
SELECT player_id, season, games_played, stored_at FROM merged"""
