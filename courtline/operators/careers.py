"""Career and single-game questions over the typed box-score table.

Every function takes the typed table and returns a DataFrame; stats, keys,
thresholds and cut-offs are parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.casts import lenient_int

# Counting stats summed by career totals, in report order.
COUNTING_STATS = ("pts", "reb", "ast", "stl", "blk", "to", "oreb", "dreb",
                  "fgm", "fg3m", "fg3a", "ftm", "fta")

# The stat line shown for a single game.
STAT_LINE = ("pts", "reb", "ast", "stl", "blk", "to")


def _require_numeric(df: DataFrame, stats) -> None:
    kinds = dict(df.dtypes)
    text = [s for s in stats if not isinstance(df.schema[s].dataType, T.NumericType)]
    if text:
        raise TypeError(f"stats must be numeric, got {[(s, kinds[s]) for s in text]}")


def filter_player(lines: DataFrame, name: str) -> DataFrame:
    """Lines of one exact, case-sensitive name."""
    return lines.where(F.col("player_name") == name)


def stat_thresholds(thresholds: dict[str, int]) -> Column:
    """AND of strict lower bounds; a null stat fails."""
    return reduce(lambda a, b: a & b,
                  [F.coalesce(F.col(s) > bound, F.lit(False)) for s, bound in thresholds.items()])


def leaderboard(df: DataFrame, metric: str, key: str = "player_name", limit: int | None = None) -> DataFrame:
    """Sort by a metric, highest first (nulls last), ties by key; optionally keep the top rows."""
    out = df.orderBy(F.desc_nulls_last(metric), F.asc(key))
    return out.limit(limit) if limit is not None else out


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of integers rounded half up (away from zero) to ``places``, in exact arithmetic.

    Integer division avoids the double rounding that a floating mean can show
    on values such as 1.005.
    """
    scale = 10 ** places
    num = F.abs(total).cast("bigint") * (2 * scale) + count
    den = count.cast("bigint") * 2
    q = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(count > 0, F.signum(total) * q / F.lit(float(scale)))


def career_totals(lines: DataFrame, key: str = "player_name", stats=COUNTING_STATS) -> DataFrame:
    """Row count and sums of the counting stats per key (null when a key has no value)."""
    _require_numeric(lines, stats)
    aggs = [F.count(F.lit(1)).alias("lines")] + [F.sum(s).cast("bigint").alias(s) for s in stats]
    return lines.groupBy(key).agg(*aggs)


def career_points_for_name(lines: DataFrame, name: str, stat: str = "pts") -> DataFrame:
    """Career total of one stat for one exact name; no row if the name never appears."""
    _require_numeric(lines, [stat])
    return filter_player(lines, name).groupBy("player_name").agg(F.sum(stat).cast("bigint").alias(stat))


def career_averages(lines: DataFrame, stat: str = "reb", key: str = "player_name") -> DataFrame:
    """Per-game mean of a stat per key, rounded to two places, as a leaderboard."""
    _require_numeric(lines, [stat])
    avg = exact_mean(F.sum(stat), F.count(stat)).alias("avg")
    return leaderboard(lines.groupBy(key).agg(avg), "avg", key)


def threshold_game_counts(lines: DataFrame, thresholds: dict[str, int] | None = None,
                          key: str = "player_name") -> DataFrame:
    """Games where every stat is strictly above its bound (a null stat fails), per key.

    The default bounds count triple-doubles of points, rebounds and assists.
    """
    thresholds = thresholds or {"pts": 9, "reb": 9, "ast": 9}
    _require_numeric(lines, thresholds)
    counts = lines.where(stat_thresholds(thresholds)).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return leaderboard(counts, "count", key)


def double_figure_games(lines: DataFrame, stats=("pts", "reb", "ast", "stl", "blk"), at_least: int = 2,
                        key: str = "player_name", floor: int = 10) -> DataFrame:
    """Games with ``at_least`` of the stats at ``floor`` or more, per key (double-doubles by default)."""
    _require_numeric(lines, stats)
    hits = reduce(lambda a, b: a + b,
                  [F.when(F.col(s) >= floor, 1).otherwise(0) for s in stats])
    return leaderboard(lines.where(hits >= at_least).groupBy(key).agg(F.count(F.lit(1)).alias("count")),
                       "count", key)


def _value_ranks(lines: DataFrame, stat: str, game: str, n: int | None = None) -> DataFrame:
    """Dense rank of each distinct (game, value) pair, optionally only ranks ``n`` or better.

    Distinct pairs are few (at most one per score in a game), so the window
    sorts small groups even when one game holds a huge share of the lines.
    """
    order = Window.partitionBy(game).orderBy(F.desc_nulls_last(stat))
    ranks = lines.select(game, stat).distinct().withColumn("rank", F.dense_rank().over(order))
    if n is not None:
        ranks = ranks.where(F.col("rank") <= n)
    return ranks.withColumnRenamed(game, "_g").withColumnRenamed(stat, "_v")


def _join_ranks(lines: DataFrame, ranks: DataFrame, stat: str, game: str) -> DataFrame:
    cond = F.col(game).eqNullSafe(F.col("_g")) & F.col(stat).eqNullSafe(F.col("_v"))
    return lines.join(ranks, cond).drop("_g", "_v")


def rank_within_game(lines: DataFrame, stat: str = "pts", game: str = "game_id") -> DataFrame:
    """Dense rank of every line by ``stat`` within its game, highest first, nulls last.

    The rank is computed over the distinct (game, value) pairs and joined back,
    so a game holding a huge share of the lines never lands in a single sort;
    the join key (game, value) also spreads such a game over many tasks.
    """
    _require_numeric(lines, [stat])
    return _join_ranks(lines, _value_ranks(lines, stat, game), stat, game)


def top_ranks_per_game(lines: DataFrame, n: int = 2, stat: str = "pts", game: str = "game_id") -> DataFrame:
    """Lines holding the top ``n`` distinct values of each game; ties keep every line.

    Only the (game, value) pairs ranked ``n`` or better are joined back.  That
    table holds at most ``n`` rows per game; adaptive execution broadcasts it
    when it measures small and splits skewed join partitions otherwise.
    """
    _require_numeric(lines, [stat])
    return _join_ranks(lines, _value_ranks(lines, stat, game, n), stat, game)


def top_rank_counts(lines: DataFrame, n: int = 2, stat: str = "pts", key: str = "player_name") -> DataFrame:
    """How often each key reached rank ``n`` or better in a game, as a leaderboard."""
    counts = top_ranks_per_game(lines, n, stat).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return leaderboard(counts, "count", key)


def single_game_leaders(lines: DataFrame, stat: str = "pts", k: int = 10) -> DataFrame:
    """The ``k`` best single-game lines by ``stat``, ties broken by game id then player id."""
    _require_numeric(lines, [stat])
    return (lines.orderBy(F.desc_nulls_last(stat), F.asc_nulls_last("game_id"), F.asc_nulls_last("player_id"))
            .limit(k).select("player_name", "game_id", "player_id", *STAT_LINE))


def player_game_log(lines: DataFrame, name: str) -> DataFrame:
    """Every line of one exact name with the main stats, in season and game order."""
    return (filter_player(lines, name)
            .select("season", "game_id", "player_name", "team_abbreviation", *STAT_LINE)
            .orderBy("season", "game_id"))


def career_totals_by_id(lines: DataFrame) -> DataFrame:
    """Career totals per player id, with every name the id was listed under."""
    return (lines.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.sort_array(F.collect_set("player_name")).alias("names"),
        F.count(F.lit(1)).alias("lines"),
        F.size(F.collect_set("season")).cast("bigint").alias("seasons"),
        *[F.sum(s).cast("bigint").alias(s) for s in ("pts", "reb", "ast")],
    ))


def namesakes(lines: DataFrame) -> DataFrame:
    """Names listed with two or more distinct player ids; these merge in name-keyed careers."""
    return (lines.where(F.col("player_name").isNotNull()).groupBy("player_name").agg(
        F.sort_array(F.collect_set("player_id")).alias("ids"),
        F.count(F.lit(1)).alias("lines"),
    ).where(F.size("ids") >= 2))


def career_highs(lines: DataFrame, stat: str = "pts") -> DataFrame:
    """Each player's best single-game value, the number of games reaching it and the first one.

    Two aggregations and no join: first per (player, value), then the best value
    per player, so a player with a huge share of lines is reduced map-side.
    """
    per_value = (lines.where(F.col("player_id").isNotNull() & F.col(stat).isNotNull())
                 .groupBy("player_id", stat).agg(
                     F.count_distinct("game_id").alias("times"),
                     F.min("game_id").alias("first_game")))
    best = F.max_by(F.struct("times", "first_game"), stat).alias("b")
    return (per_value.groupBy("player_id").agg(F.max(stat).alias("high"), best)
            .select("player_id", "high", "b.times", "b.first_game"))


def home_away_splits(lines: DataFrame, stat: str = "pts") -> DataFrame:
    """Per-game mean of ``stat`` at home and away per player id."""
    home = F.col("home_game")
    return (lines.where(F.col("player_id").isNotNull() & home.isNotNull()).groupBy("player_id").agg(
        F.avg(F.when(home, F.col(stat))).alias("home_ppg"),
        F.avg(F.when(~home, F.col(stat))).alias("away_ppg"),
    ))


def _ratio(made: Column, attempts: Column) -> Column:
    return F.when(attempts != 0, made.cast("double") / attempts)


def shooting_percentages(lines: DataFrame) -> DataFrame:
    """Career field-goal, three-point and free-throw percentages per player id."""
    typed = lines.where(F.col("player_id").isNotNull()).select(
        "player_id", "fgm", lenient_int("fga").alias("fga"), "fg3m", "fg3a", "ftm", "fta")
    sums = typed.groupBy("player_id").agg(*[F.sum(c).cast("bigint").alias(c)
                                           for c in ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")])
    return sums.select(
        "player_id", "fgm", "fga",
        _ratio(F.col("fgm"), F.col("fga")).alias("fg_pct"),
        _ratio(F.col("fg3m"), F.col("fg3a")).alias("fg3_pct"),
        _ratio(F.col("ftm"), F.col("fta")).alias("ft_pct"),
    )


def minutes_and_plus_minus(lines: DataFrame) -> DataFrame:
    """Career minutes and plus-minus per player id from the two text columns."""
    typed = lines.where(F.col("player_id").isNotNull()).select(
        "player_id", lenient_int("min").alias("m"), lenient_int("plus_minus").alias("pm"))
    return typed.groupBy("player_id").agg(
        F.count("m").alias("played"),
        F.sum("m").cast("bigint").alias("minutes"),
        F.sum("pm").cast("bigint").alias("plus_minus"),
    )
