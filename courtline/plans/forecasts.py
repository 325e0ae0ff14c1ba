"""Forecasts and comparisons made from the clean player lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import similar
from courtline.operators.bios import merge_player_seasons
from courtline.operators.game_forecasts import game_records, home_win_forecasts
from courtline.operators.player_games import team_game_log
from courtline.operators.projections import projected_scoring, season_records
from courtline.plans.bios import current_bio_entries
from courtline.plans.games import player_games
from courtline.sources.raw import read_table
from courtline.workspace import new_work_dir


def project_player_scoring(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Each player's points per game in ``season`` (default: the latest), forecast from earlier seasons and bios."""
    bios = merge_player_seasons(None, current_bio_entries(spark, root))
    work = new_work_dir(spark, "season-records")
    season_records(player_games(spark, root), bios).write.parquet(work)
    records = spark.read.parquet(work)
    return projected_scoring(records, season or records.agg(F.max("season")).first()[0])


def forecast_games(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """The home team's chance in every game of ``season`` (default: the latest), forecast from earlier days."""
    lines = player_games(spark, root)
    work = new_work_dir(spark, "game-records")
    game_records(lines, team_game_log(lines, read_table(spark, root, "scoreboard_days"))).write.parquet(work)
    records = spark.read.parquet(work)
    return home_win_forecasts(records, season or records.agg(F.max("season")).first()[0])


def similar_players(spark: SparkSession, root: str, k: int = 10, least_minutes: int = 1) -> DataFrame:
    """The ``k`` most similar seasons of other players for every player's season of ``least_minutes`` or more."""
    work = new_work_dir(spark, "player-profiles")
    similar.profiles(player_games(spark, root), least_minutes).write.parquet(work)
    return similar.similar_players(spark.read.parquet(work), k)
