"""Per-season questions over the typed box-score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stats whose single-game records are kept per season.
RECORD_STATS = ("pts", "reb", "ast", "stl", "blk")


def season_totals(lines: DataFrame) -> DataFrame:
    """Games, totals and points per game per (player id, season)."""
    pts = F.col("pts")
    return (lines.where(F.col("player_id").isNotNull()).groupBy("player_id", "season").agg(
        F.count_distinct(F.when(pts.isNotNull(), F.col("game_id"))).alias("games"),
        F.sum("pts").cast("bigint").alias("pts"),
        F.sum("reb").cast("bigint").alias("reb"),
        F.sum("ast").cast("bigint").alias("ast"),
        F.avg("pts").alias("ppg"),
    ))


def season_scoring_leaders(lines: DataFrame, k: int = 10, min_games: int = 1) -> DataFrame:
    """Players whose points-per-game rank is ``k`` or better in their season; ties may exceed k.

    The rank is 1 plus the number of players with a strictly higher average.
    """
    per = (lines.where(F.col("player_id").isNotNull()).groupBy("player_id", "season")
           .agg(F.avg("pts").alias("ppg"), F.count("pts").alias("n")))
    per = per.where((F.col("n") >= min_games) & F.col("ppg").isNotNull())
    order = Window.partitionBy("season").orderBy(F.desc("ppg"))
    return (per.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)
            .select("season", "player_id", "ppg", "rank"))


def single_game_records_by_season(lines: DataFrame, stats=RECORD_STATS) -> DataFrame:
    """Best single-game value of each stat per season, with every (game, player) reaching it.

    The maxima table has one row per season and stat, a size bounded by the
    number of seasons, so it is broadcast to the lines instead of shuffling them.
    """
    long = (lines.select("season", "game_id", "player_id", *stats)
            .unpivot(["season", "game_id", "player_id"], list(stats), "stat", "value")
            .where(F.col("value").isNotNull()))
    best = long.groupBy("season", "stat").agg(F.max("value").alias("value"))
    return (long.join(F.broadcast(best), ["season", "stat", "value"])
            .select("season", "stat", "value", "game_id", "player_id").distinct())


def approx_distinct_players(raw_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty player ids per (season, team code) of the raw lines.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per group and partition.
    """
    pid = F.col("player_id")
    return raw_lines.groupBy("season", "team_abbreviation").agg(
        F.approx_count_distinct(F.when(pid != "", pid), rsd).alias("players"))


def approx_points_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of single-game points per season.

    The rank error is at most 1/accuracy of the season's count.
    """
    q = F.percentile_approx("pts", [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("pts").isNotNull()).groupBy("season").agg(q.alias("q"))
            .select("season", *[F.get("q", i).cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def team_season_totals(lines: DataFrame) -> DataFrame:
    """Per team code and season: games, totals of the main stats and points per game."""
    stats = ("pts", "reb", "ast", "stl", "blk", "to")
    sums = (lines.where(F.col("team_abbreviation").isNotNull())
            .groupBy("team_abbreviation", "season").agg(
                F.count_distinct("game_id").alias("games"),
                *[F.sum(s).cast("bigint").alias(s) for s in stats]))
    return sums.withColumn("ppg", F.when(F.col("games") > 0, F.col("pts") / F.col("games")))


def scoring_streaks(lines: DataFrame, floor: int = 20) -> DataFrame:
    """Longest run of consecutive games with ``floor`` or more points per player id.

    A player's games are ordered by season, then game id; a game counts once
    with its best line.  Runs are found per (player, season) with the
    gaps-and-islands method, then joined across seasons over one summary row
    per season, so no single sort ever holds a player's whole career.
    """
    games = (lines.where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
             .groupBy("player_id", "season", "game_id")
             .agg(F.coalesce(F.max("pts") >= floor, F.lit(False)).alias("hit")))
    in_season = Window.partitionBy("player_id", "season").orderBy("game_id")
    by_hit = Window.partitionBy("player_id", "season", "hit").orderBy("game_id")
    numbered = (games.withColumn("rn", F.row_number().over(in_season))
                .withColumn("island", F.col("rn") - F.row_number().over(by_hit)))
    runs = (numbered.where("hit").groupBy("player_id", "season", "island")
            .agg(F.count(F.lit(1)).alias("len"), F.min("rn").alias("first_rn"), F.max("rn").alias("last_rn")))
    sizes = numbered.groupBy("player_id", "season").agg(F.count(F.lit(1)).alias("n"))
    seasons = (sizes.join(runs, ["player_id", "season"], "left").groupBy("player_id", "season").agg(
        F.first("n").alias("n"),
        F.coalesce(F.max("len"), F.lit(0)).alias("best"),
        F.coalesce(F.max(F.when(F.col("first_rn") == 1, F.col("len"))), F.lit(0)).alias("prefix"),
        F.coalesce(F.max(F.when(F.col("last_rn") == F.col("n"), F.col("len"))), F.lit(0)).alias("suffix")))
    seasons = seasons.withColumn("whole", F.col("prefix") == F.col("n"))
    order = Window.partitionBy("player_id").orderBy("season")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seasons = seasons.withColumn("grp", F.sum(F.when(~F.col("whole"), 1).otherwise(0)).over(upto))
    in_grp = Window.partitionBy("player_id", "grp").orderBy("season").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seasons = (seasons
               .withColumn("whole_n", F.sum(F.when(F.col("whole"), F.col("n")).otherwise(0)).over(in_grp))
               .withColumn("head_suffix", F.max(F.when(~F.col("whole"), F.col("suffix"))).over(
                   Window.partitionBy("player_id", "grp")))
               .withColumn("carry", F.coalesce(F.lag("whole_n").over(order), F.lit(0))
                           + F.coalesce(F.lag("head_suffix").over(order), F.lit(0))))
    return seasons.groupBy("player_id").agg(
        F.sum("n").cast("bigint").alias("games"),
        F.max(F.greatest("best", F.col("carry") + F.col("prefix"))).cast("bigint").alias("longest"))
