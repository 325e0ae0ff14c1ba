"""Team questions built from player lines: game scores, results, records and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.box_lines import type_box_lines


def team_game_scores(raw_lines: DataFrame) -> DataFrame:
    """Points per (game, team code) from the legacy lines, counting each exact row once."""
    typed = type_box_lines(raw_lines.dropDuplicates())
    return (typed.where(F.col("team_abbreviation").isNotNull())
            .groupBy("game_id", "team_abbreviation").agg(
                F.max("season").alias("season"),
                F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("pts"),
                F.count(F.lit(1)).alias("players"),
                F.coalesce(F.bool_or("home_game"), F.lit(False)).alias("home")))


def _two_team_games(scores: DataFrame) -> DataFrame:
    g = scores.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.max("season").alias("season"),
        F.max("pts").alias("hi"),
        F.min("pts").alias("lo"),
        F.max_by(F.struct("team_abbreviation", "home"), "pts").alias("top"),
        F.min_by(F.struct("team_abbreviation", "home"), "pts").alias("bottom"),
    ).where(F.col("teams") == 2)
    decided = F.col("hi") > F.col("lo")
    return g.select(
        "game_id", "season",
        F.when(decided, F.col("top.team_abbreviation")).alias("winner"),
        F.when(decided, F.col("bottom.team_abbreviation")).alias("loser"),
        F.col("hi").alias("winner_pts"),
        F.col("lo").alias("loser_pts"),
        (F.col("hi") - F.col("lo")).alias("margin"),
        F.when(decided, F.col("top.home")).alias("winner_home"),
    )


def game_results(scores: DataFrame) -> DataFrame:
    """Winner, loser and score of each game with exactly two teams; a tie names no winner."""
    return _two_team_games(scores).drop("winner_home")


def team_season_records(scores: DataFrame) -> DataFrame:
    """Wins, losses and home wins per (team, season) over decided games."""
    results = _two_team_games(scores).where(F.col("winner").isNotNull())
    sides = F.array(
        F.struct(F.col("winner").alias("team_abbreviation"), F.lit(1).alias("w"), F.lit(0).alias("l"),
                 F.when(F.col("winner_home"), 1).otherwise(0).alias("hw")),
        F.struct(F.col("loser").alias("team_abbreviation"), F.lit(0).alias("w"), F.lit(1).alias("l"),
                 F.lit(0).alias("hw")),
    )
    return (results.select("season", F.inline(sides)).groupBy("team_abbreviation", "season").agg(
        F.sum("w").cast("bigint").alias("wins"),
        F.sum("l").cast("bigint").alias("losses"),
        F.sum("hw").cast("bigint").alias("home_wins")))


def team_rosters(lines: DataFrame) -> DataFrame:
    """Players per (team code, season) with their games and smallest listed name."""
    return (lines.where(F.col("team_abbreviation").isNotNull() & F.col("player_id").isNotNull())
            .groupBy("team_abbreviation", "season", "player_id").agg(
                F.min("player_name").alias("name"),
                F.count_distinct("game_id").alias("games")))


def players_on_several_teams(rosters: DataFrame) -> DataFrame:
    """(player id, season) pairs with two or more team codes, codes sorted."""
    return (rosters.groupBy("player_id", "season")
            .agg(F.sort_array(F.collect_set("team_abbreviation")).alias("teams"))
            .where(F.size("teams") >= 2))


def team_game_totals(raw_lines: DataFrame) -> DataFrame:
    """Per (game, team code): sums of the counting stats, each exact row counted once.

    Missing values count as zero, so every sum is a number.
    """
    from courtline.functions.casts import lenient_int

    typed = type_box_lines(raw_lines.dropDuplicates()).withColumn("fga", lenient_int("fga"))
    stats = ("pts", "fgm", "fga", "fg3m", "ftm", "fta", "oreb", "dreb", "to")
    return (typed.where(F.col("team_abbreviation").isNotNull())
            .groupBy("game_id", "team_abbreviation").agg(
                F.max("season").alias("season"),
                *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in stats]))


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den)


def team_four_factors(raw_lines: DataFrame) -> DataFrame:
    """Season four factors per team over games with exactly two teams.

    efg_pct = (FGM + 0.5 * 3PM) / FGA, tov_pct = TOV / (FGA + 0.44 * FTA + TOV),
    orb_pct = ORB / (ORB + opponent DRB), ft_rate = FTM / FGA, each a ratio of
    season sums.  The opponent's rebounds come from the game total minus the
    team's own, over a window of the two team rows of a game.
    """
    from pyspark.sql import Window

    per_game = Window.partitionBy("game_id")
    games = (team_game_totals(raw_lines)
             .withColumn("teams", F.count(F.lit(1)).over(per_game))
             .withColumn("opp_dreb", F.sum("dreb").over(per_game) - F.col("dreb"))
             .where(F.col("teams") == 2))
    s = games.groupBy("team_abbreviation", "season").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(c).alias(c) for c in ("fgm", "fga", "fg3m", "ftm", "fta", "oreb", "opp_dreb", "to")])
    return s.select(
        "team_abbreviation", "season", "games",
        _ratio(F.col("fgm") + 0.5 * F.col("fg3m"), F.col("fga")).alias("efg_pct"),
        _ratio(F.col("to"), F.col("fga") + 0.44 * F.col("fta") + F.col("to")).alias("tov_pct"),
        _ratio(F.col("oreb"), F.col("oreb") + F.col("opp_dreb")).alias("orb_pct"),
        _ratio(F.col("ftm"), F.col("fga")).alias("ft_rate"),
    )


def head_to_head(scores: DataFrame) -> DataFrame:
    """Per season and pair of teams (codes in order): games, wins of each side and mean margin."""
    g = (scores.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.max("season").alias("season"),
        F.min("team_abbreviation").alias("team_a"),
        F.max("team_abbreviation").alias("team_b"),
        F.min_by("pts", "team_abbreviation").alias("a_pts"),
        F.max_by("pts", "team_abbreviation").alias("b_pts"))
        .where(F.col("teams") == 2))
    return g.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a_pts") > F.col("b_pts")).alias("a_wins"),
        F.count_if(F.col("b_pts") > F.col("a_pts")).alias("b_wins"),
        F.avg(F.abs(F.col("a_pts") - F.col("b_pts"))).alias("avg_margin"))
