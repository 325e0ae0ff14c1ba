"""Season figures of players and teams that need both sides of a game, and what was known before each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMED = ["min", "fgm", "fga", "fg3m", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "to", "pts"]
LATEST_GAMES = 5

# What a player's rates need of the player's own line, the team's and the opponent's.
RATED = {
    "p": ("line", ["min", "fgm", "fga", "fta", "oreb", "dreb", "ast", "to", "pts"]),
    "t": ("own", ["min", "fgm", "fga", "fta", "oreb", "dreb", "to"]),
    "o": ("other", ["oreb", "dreb"]),
}


def _sums(prefix: str = "", columns: list[str] = SUMMED) -> list[Column]:
    return [F.coalesce(F.sum(prefix + c), F.lit(0)).alias(c) for c in columns]


def _ratio(part: Column, whole: Column) -> Column:
    """``part / whole``, null unless ``whole`` is above zero."""
    return F.when(whole > 0, part / whole)


def both_sides(lines: DataFrame) -> DataFrame:
    """(game_id, season, team_abbreviation, own, other) for each team of a game of two teams.

    ``own`` and ``other`` hold the sums over the team's lines and its opponent's.
    """
    sides = (lines.where(F.col("team_abbreviation").isNotNull()).groupBy("game_id", "team_abbreviation")
             .agg(F.min("season").alias("season"), *_sums()))
    # A game has at most as many sides as there are teams.
    games = (sides.groupBy("game_id").agg(F.min("season").alias("season"), F.collect_list(
        F.struct("team_abbreviation", F.struct(*SUMMED).alias("own"))).alias("t")).where(F.size("t") == 2))
    pair = [F.struct(F.col("t")[i]["team_abbreviation"].alias("team_abbreviation"), F.col("t")[i]["own"].alias("own"),
                     F.col("t")[1 - i]["own"].alias("other")) for i in (0, 1)]
    return games.select("game_id", "season", F.inline(F.array(*pair)))


def player_season_rates(lines: DataFrame) -> DataFrame:
    """Shooting, usage, rebound and assist rates per player and season, over the games that the player played in.

    Rates compare the player with the team and its opponent in the same games.
    A rate is null where there is nothing to compare with.
    """
    played = lines.where(F.col("min") > 0).select("game_id", "team_abbreviation", "player_id", F.struct(*RATED["p"][1]).alias("line"))
    sums = (played.join(both_sides(lines), ["game_id", "team_abbreviation"]).groupBy("player_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 *[F.struct(*_sums(f"{side}.", columns)).alias(name) for name, (side, columns) in RATED.items()]))
    p, t, o = F.col("p"), F.col("t"), F.col("o")
    # The minutes that one of the five places on court lasted.
    place = t["min"] / 5
    shots = p["fga"] + 0.44 * p["fta"]

    def share(part: Column, whole: Column) -> Column:
        return F.when(place > 0, _ratio(part * place, p["min"] * whole))

    return sums.select(
        "player_id", "season", "games", p["min"].alias("minutes"),
        _ratio(p["pts"], 2 * shots).alias("ts_pct"),
        share(shots + p["to"], t["fga"] + 0.44 * t["fta"] + t["to"]).alias("usg_pct"),
        share(p["oreb"], t["oreb"] + o["dreb"]).alias("oreb_pct"),
        share(p["dreb"], t["dreb"] + o["oreb"]).alias("dreb_pct"),
        F.when(place > 0, _ratio(p["ast"], F.try_divide(p["min"] * t["fgm"], place) - p["fgm"])).alias("ast_pct"))


def team_stats(lines: DataFrame) -> DataFrame:
    """Yearly figures per team: points per 100 possessions, where its points come from, its opponents and its defense."""
    sums = (both_sides(lines).groupBy("season", "team_abbreviation")
            .agg(F.count(F.lit(1)).alias("games"), F.struct(*_sums("own.")).alias("t"), F.struct(*_sums("other.")).alias("o")))
    t, o, games = F.col("t"), F.col("o"), F.col("games")

    def rating(side: Column) -> Column:
        return _ratio(100 * side["pts"], side["fga"] + 0.44 * side["fta"] - side["oreb"] + side["to"])

    return sums.select(
        "season", "team_abbreviation", "games",
        rating(t).alias("off_rating"), rating(o).alias("def_rating"), (rating(t) - rating(o)).alias("net_rating"),
        _ratio(2 * (t["fgm"] - t["fg3m"]), t["pts"]).alias("share_2pt"), _ratio(3 * t["fg3m"], t["pts"]).alias("share_3pt"),
        _ratio(t["ftm"], t["pts"]).alias("share_ft"),
        *[(o[c] / games).alias(f"opp_{c}") for c in ("pts", "reb", "ast", "to")],
        _ratio(o["fgm"], o["fga"]).alias("opp_fg_pct"), *[(t[c] / games).alias(c) for c in ("dreb", "stl", "blk")])


def player_game_features(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Each player's dated game with the points to forecast and what earlier days of the season tell.

    ``log`` has one row per team and game.  Games in which a player has no points
    recorded count for nothing later.  Other games of the same day are not used.
    """
    earlier_days = (Window.orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1))
    dated = log.where(F.col("game_date").isNotNull()).select(
        "game_id", "season", "game_date", "team_abbreviation", "opponent", "home", "opp_pts")
    allowed = dated.select("game_id", F.col("team_abbreviation").alias("opponent"), F.avg("opp_pts").over(
        earlier_days.partitionBy("season", "team_abbreviation")).alias("opp_allowed"))
    games = dated.drop("opp_pts").join(allowed, ["game_id", "opponent"])
    scored = F.col("pts").isNotNull()
    latest = (Window.partitionBy("season", "player_id", scored).orderBy("game_date", "game_id")
              .rowsBetween(1 - LATEST_GAMES, Window.currentRow))
    before = earlier_days.partitionBy("season", "player_id")
    rows = (lines.select("game_id", "team_abbreviation", "player_id", "pts", "min")
            .join(games, ["game_id", "team_abbreviation"])
            # All windows below split a player's season at most further, so the rows move only once for them.
            .repartition("season", "player_id").withColumn("form", F.avg("pts").over(latest)))
    return rows.select(
        "game_id", "player_id", "season", "game_date", "team_abbreviation", "opponent", "home", "pts",
        F.count("pts").over(before).alias("games_before"), F.avg("pts").over(before).alias("ppg_before"),
        F.avg(F.when(scored, F.col("min"))).over(before).alias("min_before"),
        F.max_by("form", F.when(scored, F.struct("game_date", "game_id"))).over(before).alias("ppg_last5"),
        F.datediff("game_date", F.max(F.when(scored, F.col("game_date"))).over(before)).alias("rest_days"), "opp_allowed")
