"""Forecasts of players' scoring in a season from what was known before it."""

from __future__ import annotations

from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A player's record counts as if so many games at the usual level came before it.
USUAL_GAMES = 2
# What the bios of the season itself may tell.
TRAITS = ["age", "player_height_inches", "player_weight", "draft_number", "draft_year"]


def season_records(lines: DataFrame, bios: DataFrame) -> DataFrame:
    """One row per player and season with its scoring, its traits and the player's record before it."""
    scoring = (lines.where("player_id is not null and season is not null and pts is not null").groupBy("player_id", "season")
               .agg(F.sum("pts").alias("points"), F.count("pts").alias("games")))
    listed = bios.select("player_id", "season", F.col("pts").cast("double").alias("listed"),
                         *[F.col(c).cast("double").alias(c) for c in TRAITS])
    # A player has one row per season, so these windows stay small.
    before = Window.partitionBy("player_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return (scoring.join(listed, ["player_id", "season"], "full")
            .select("player_id", "season", "games", (F.col("points") / F.col("games")).alias("actual"), *TRAITS,
                    F.coalesce(F.sum("points").over(before), F.lit(0)).alias("points_before"),
                    F.coalesce(F.sum("games").over(before), F.lit(0)).alias("games_before"),
                    F.last(F.col("points") / F.col("games"), ignorenulls=True).over(before).alias("latest"),
                    F.avg("listed").over(before).alias("listed_before"))
            .where("games is not null"))


def projected_scoring(records: DataFrame, target: int) -> DataFrame:
    """(player_id, season, predicted, actual) points per game for every player of season ``target``.

    A player's record, drawn toward the usual level, is the first guess.  A linear
    model trained on earlier seasons says how traits, the latest season and earlier
    listings move it.  The target season's own figures are never used.  Without
    earlier seasons there is nothing to learn from, which is an error.
    """
    earlier = records.where(F.col("season") < target)
    usual = earlier.agg(F.avg("actual")).first()[0]
    if usual is None:
        raise ValueError(f"no season before {target} to learn from")
    guess = (F.col("points_before") + USUAL_GAMES * usual) / (F.col("games_before") + USUAL_GAMES)
    known = (F.col("games_before") > 0).cast("double")
    inputs = records.withColumn("guess", guess).withColumns({
        "known": known,
        "trend": F.coalesce(F.col("latest") - F.col("guess"), F.lit(0.0)),
        "listed_more": F.coalesce(F.col("listed_before") - F.col("guess"), F.lit(0.0)),
        "new_listed_more": F.coalesce((1 - known) * (F.col("listed_before") - F.col("guess")), F.lit(0.0)),
        "change": F.col("actual") - F.col("guess")})
    past, now = inputs.where(F.col("season") < target), inputs.where(F.col("season") == target)
    # Traits that no earlier season has cannot be filled in or learnt from.
    counts = past.agg(*[F.count(c).alias(c) for c in TRAITS]).first()
    traits = [c for c in TRAITS if counts[c]]
    filled = Imputer(inputCols=traits, outputCols=[f"{c}_filled" for c in traits]).fit(past) if traits else None
    vectors = VectorAssembler(inputCols=["known", "trend", "listed_more", "new_listed_more", *[f"{c}_filled" for c in traits]],
                              outputCol="features")

    def prepared(rows: DataFrame) -> DataFrame:
        return vectors.transform(filled.transform(rows) if filled else rows)

    model = LinearRegression(labelCol="change", regParam=0.05, solver="normal").fit(prepared(past))
    return model.transform(prepared(now)).select(
        "player_id", "season", F.greatest(F.lit(0.0), F.col("guess") + F.col("prediction")).alias("predicted"), "actual")
