"""Forecasts of who wins a game, from earlier days and the players listed for it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Averages count as if so many games without points, or level games, came before them.
NEW_PLAYER_GAMES = 5
NEW_TEAM_GAMES = 10
# Each is the home team's figure minus the away team's.
INPUTS = ["listed", "scoring", "new_players", "starters_scoring", "form"]


def game_records(lines: DataFrame, log: DataFrame) -> DataFrame:
    """One row per dated game with exactly one home team: its teams, its result and how they compare beforehand.

    ``lines`` has one row per player and game, ``log`` one per team and game.
    Only strictly earlier days count, but for the players listed and who starts.
    """
    earlier_days = Window.orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    season = earlier_days.partitionBy("season", "team_abbreviation")
    margin = F.col("pts") - F.col("opp_pts")
    teams = log.where(F.col("game_date").isNotNull()).select(
        "game_id", "season", "game_date", "team_abbreviation", "home", "won",
        (F.coalesce(F.sum(margin).over(season), F.lit(0)) / (F.count(margin).over(season) + NEW_TEAM_GAMES)).alias("form"))
    career = earlier_days.partitionBy("player_id")
    games_before = F.count(F.lit(1)).over(career) + NEW_PLAYER_GAMES
    players = (lines.select("game_id", "team_abbreviation", "player_id", "pts", "start_position")
               .join(teams, ["game_id", "team_abbreviation"])
               .withColumn("scoring", F.coalesce(F.sum("pts").over(career), F.lit(0)) / games_before)
               .withColumn("new_players", NEW_PLAYER_GAMES / games_before)
               .withColumn("starters_scoring", F.when(F.length("start_position") > 0, F.col("scoring")).otherwise(0.0)))
    sides = players.groupBy("game_id", "team_abbreviation").agg(
        *[F.first(c).alias(c) for c in ("season", "game_date", "home", "won", "form")],
        F.count(F.lit(1)).alias("listed"), *[F.sum(c).alias(c) for c in ("scoring", "new_players", "starters_scoring")])
    home, away = (F.max(F.when(side, F.struct("team_abbreviation", "won", *INPUTS))) for side in (F.col("home"), ~F.col("home")))
    return (sides.groupBy("game_id").agg(F.min("season").alias("season"), F.min("game_date").alias("game_date"),
                                         home.alias("h"), away.alias("a"))
            .where("h is not null and a is not null")
            .select("game_id", "season", "game_date", F.col("h.team_abbreviation").alias("home_team"),
                    F.col("a.team_abbreviation").alias("away_team"), F.col("h.won").alias("home_won"),
                    *[(F.col(f"h.{c}") - F.col(f"a.{c}")).cast("double").alias(c) for c in INPUTS]))


def home_win_forecasts(records: DataFrame, target: int) -> DataFrame:
    """The probability that the home team wins, for every game of season ``target``.

    A logistic model learns from all games before the season's first day.  Having
    none with a winner is an error.
    """
    now = records.where(F.col("season") == target)
    opening = now.agg(F.min("game_date")).first()[0]
    past = records.where((F.col("game_date") < F.lit(opening)) & F.col("home_won").isNotNull())
    if past.isEmpty():
        raise ValueError(f"no games before season {target} to learn from")
    vectors = VectorAssembler(inputCols=INPUTS, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(
        vectors.transform(past.withColumn("label", F.col("home_won").cast("double"))))
    return model.transform(vectors.transform(now)).select(
        "game_id", "season", "game_date", "home_team", "away_team",
        vector_to_array("probability")[1].alias("home_win_prob"), "home_won")
