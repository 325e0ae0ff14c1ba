"""Players' effect on the score margin, adjusted for teammates and opponents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME_MINUTES = 48
# How far a rating may be from the exact solution.
ACCURACY = 1e-8


def solved_ratings(game: np.ndarray, player: np.ndarray, share: np.ndarray, margin: np.ndarray, weight: float) -> np.ndarray:
    """Ratings that minimise the squared errors of ``margin`` plus ``weight`` times their own squares.

    ``game``, ``player`` and ``share`` have one entry per line.  Conjugate gradients
    need only sums over the lines, so memory grows with them and not with the square of the players.
    """
    games, players = len(margin), int(player.max()) + 1
    scale = np.bincount(player, share ** 2, players) + weight
    ratings, error = np.zeros(players), margin.astype(float)
    slope = first = np.bincount(player, share * error[game], players)
    step, size = slope / scale, slope @ (slope / scale)
    # No rating is further off than the slope's length divided by the weight.
    while np.linalg.norm(slope) > max(ACCURACY * weight, 1e-14 * np.linalg.norm(first)):
        change = np.bincount(game, share * step[player], games)
        length = size / (change @ change + weight * (step @ step))
        ratings += length * step
        error -= length * change
        slope = np.bincount(player, share * error[game], players) - weight * ratings
        size, before = slope @ (slope / scale), size
        step = slope / scale + size / before * step
    return ratings


def player_impact(lines: DataFrame, log: DataFrame, weight: float = 20.0) -> DataFrame:
    """(season, player_id, games, minutes, rating) for everyone who played in a game of two teams.

    A game's margin is expected to be the players' ratings, each by the share of the
    game that the player was on court, added up for one team and taken off for the
    other.  Ratings minimise the squared errors of a season plus ``weight`` times
    their own squares.  A season's task holds three numbers for each of its lines.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")
    # Each game counts once, seen from the team whose code comes first.
    side = F.when(F.col("team_abbreviation") < F.col("opponent"), 1).otherwise(-1)
    teams = log.select("game_id", "season", "team_abbreviation", side.alias("side"),
                       (side * (F.col("pts") - F.col("opp_pts"))).alias("margin"))
    games = (lines.where(F.col("min") > 0).select("game_id", "team_abbreviation", "player_id", "min")
             .join(teams, ["game_id", "team_abbreviation"]).groupBy("game_id", "season")
             .agg(F.first("margin").alias("margin"), F.collect_list(F.struct(
                 "player_id", (F.col("side") * F.col("min")).alias("minutes"))).alias("p"))
             .select("season", "margin", F.col("p.player_id").alias("players"), F.col("p.minutes").alias("minutes")))

    def solved(season: pa.Table) -> pa.Table:
        lists = season["players"].combine_chunks()
        game = np.repeat(np.arange(len(season)), lists.value_lengths().to_numpy())
        players, player = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        minutes = season["minutes"].combine_chunks().flatten().to_numpy()
        ratings = solved_ratings(game, player, minutes / GAME_MINUTES, season["margin"].to_numpy(), weight)
        return pa.table({
            "season": pa.array([season["season"][0].as_py()] * len(players), pa.int32()), "player_id": players,
            "games": np.bincount(player), "minutes": np.bincount(player, np.abs(minutes)).astype(np.int64), "rating": ratings})

    return games.groupBy("season").applyInArrow(
        solved, "season int, player_id int, games long, minutes long, rating double")
