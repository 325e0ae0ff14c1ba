"""Season rates and training features, made from the clean player lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import player_games as clean
from courtline.operators import rates
from courtline.operators.impact import player_impact as impact_of
from courtline.plans.games import DEFAULT_FIRST, DEFAULT_LAST, player_games
from courtline.sources.raw import read_table
from courtline.sources.seasons import write_seasons
from courtline.workspace import new_work_dir


def player_season_rates(spark: SparkSession, root: str) -> DataFrame:
    """True shooting, usage, rebound and assist rates of every player and season."""
    return rates.player_season_rates(player_games(spark, root))


def team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yearly advanced, scoring, opponent and defense figures of every team."""
    return rates.team_stats(player_games(spark, root))


def player_impact(spark: SparkSession, root: str, weight: float = 20.0) -> DataFrame:
    """Every player's effect on the score margin per season; a larger ``weight`` draws ratings closer to zero."""
    lines = player_games(spark, root)
    return impact_of(lines, clean.team_game_log(lines, read_table(spark, root, "scoreboard_days")), weight)


def player_game_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The training table for forecasts of single games, written to ``out`` (default: a fresh folder) by season."""
    out = out or new_work_dir(spark, "player-game-features")
    lines = player_games(spark, root)
    features = rates.player_game_features(lines, clean.team_game_log(lines, read_table(spark, root, "scoreboard_days")))
    write_seasons(features, out, mode="replace", seasons=range(DEFAULT_FIRST, DEFAULT_LAST + 1), cluster=["game_id"])
    return spark.read.parquet(out).select(*features.columns)
