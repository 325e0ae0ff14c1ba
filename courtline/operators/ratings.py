"""Team ratings: scoring margin adjusted for the strength of the opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solved_ratings(pairs: pd.DataFrame) -> np.ndarray:
    """The rating of each team of one season, in the order of their codes.

    ``pairs`` holds ``games`` and the summed ``margin`` for each team and opponent.  A
    rating is the mean over the team's games of margin plus opponent's rating.  That
    leaves one free constant in every group of teams linked by games; the
    smallest solution is the one in which each group adds up to zero.
    """
    teams = np.unique(pairs["team_abbreviation"])
    a, b = (np.searchsorted(teams, pairs[c]) for c in ("team_abbreviation", "opponent"))
    games = np.zeros((len(teams), len(teams)))
    np.add.at(games, (a, b), pairs["games"])
    margin = np.bincount(a, pairs["margin"], len(teams))
    return np.linalg.pinv(np.diag(games.sum(axis=1)) - games, hermitian=True) @ margin


def team_ratings(log: DataFrame) -> DataFrame:
    """(season, team_abbreviation, games, margin, rating) from a log with one row per team and game.

    Games are summed up by pair of teams first, so a task gets at most one row
    for each pair of a season.  Without games there are no rows.
    """
    pairs = log.groupBy("season", "team_abbreviation", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("pts") - F.col("opp_pts")).cast("double").alias("margin"))

    def rated(pairs: pd.DataFrame) -> pd.DataFrame:
        teams = pairs.groupby("team_abbreviation", sort=True)[["games", "margin"]].sum().reset_index()
        return pd.DataFrame({"season": pairs["season"].iloc[0], "team_abbreviation": teams["team_abbreviation"],
                             "games": teams["games"], "margin": teams["margin"] / teams["games"],
                             "rating": solved_ratings(pairs)})

    return pairs.groupBy("season").applyInPandas(
        rated, "season int, team_abbreviation string, games long, margin double, rating double")
