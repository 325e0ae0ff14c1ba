"""One clean line per player and game, and the team log made from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtline.operators.box_lines import full_types
from courtline.operators.games import ALL_STAR_CODES
from courtline.schemas import BOX_NAMES, BOX_TEXT_NAMES

KEYS = ["game_id", "player_id"]
# Spellings may differ between copies of a line; all other values must agree.
SPELLED = ("player_name", "start_position")


def candidate_lines(archive: DataFrame, legacy: DataFrame) -> DataFrame:
    """Lines of both sources, fully typed; a game found in the archive takes no legacy lines, and all-star games go."""
    lines = full_types(archive.select(*BOX_NAMES, "season", F.lit(True).alias("archived"))
                       .unionByName(legacy.select(*BOX_NAMES, "season", F.lit(False).alias("archived"))))
    texts = {c: F.nullif(F.trim(c) if c == "player_name" else F.col(c), F.lit(""))
             for c in BOX_TEXT_NAMES if dict(lines.dtypes)[c] == "string"}
    lines = lines.withColumns(texts)
    lines = lines.withColumn("home_game", F.when(F.col("team_abbreviation").isNotNull(), F.col("home_game")))
    game = _group("game_id")
    all_star = F.coalesce(F.col("team_abbreviation").isin(*ALL_STAR_CODES), F.lit(False))
    # Lines without a game belong to no game that another line could speak for.
    return (lines.withColumns({"stored": F.bool_or("archived").over(game), "all_star": F.bool_or(all_star).over(game)})
            .where(F.col("game_id").isNull() | (~F.col("all_star") & (F.col("archived") | ~F.col("stored"))))
            .select(*BOX_NAMES, "season"))


def _group(*keys: str) -> WindowSpec:
    """All lines that agree in ``keys``; the order is the same for games and for their players, so one sort serves both."""
    return (Window.partitionBy(*keys).orderBy(*[k for k in KEYS if k not in keys], "season")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def counted_lines(lines: DataFrame) -> DataFrame:
    """The lines, each with whether it is ``alone``: the only one of a known player in a known game."""
    known = F.col("game_id").isNotNull() & F.col("player_id").isNotNull()
    return lines.withColumn("alone", known & (F.count(F.lit(1)).over(_group(*KEYS)) == 1))


def judged_lines(lines: DataFrame) -> DataFrame:
    """One line per game and player, and the lines that cannot be merged, which have a ``reason``.

    Copies of a line fill each other's gaps.  If they disagree, or lack the
    game or the player, all of them are kept as they are.
    """
    copies = _group(*KEYS)
    values = [c for c in lines.columns if c not in KEYS]
    least = {f"least_{c}": F.min(c).over(copies) for c in values}
    most = {f"most_{c}": F.max(c).over(copies) for c in values if c not in SPELLED}
    nth = F.row_number().over(Window.partitionBy(*KEYS).orderBy("season"))
    conflict = F.greatest(*[F.coalesce(F.col(f"least_{c}") != F.col(f"most_{c}"), F.lit(False)) for c in values if c not in SPELLED])
    reason = (F.when(F.col("game_id").isNull() | F.col("player_id").isNull(), F.lit("missing_key"))
              .when(conflict, F.lit("conflicting_values")))
    return (lines.withColumns(least | most | {"nth": nth}).withColumn("reason", reason)
            .where("reason is not null or nth = 1")
            .select(*[F.when(F.col("reason").isNull(), F.col(f"least_{c}")).otherwise(F.col(c)).alias(c) if c in values else c
                      for c in lines.columns], "reason"))


def merged_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) of ``judged_lines``: the lines without and with a ``reason``."""
    judged = judged_lines(lines)
    return judged.where("reason is null").drop("reason"), judged.where("reason is not null")


def team_game_log(lines: DataFrame, scoreboards: DataFrame) -> DataFrame:
    """One row per team and game of two teams: opponent, score, days of rest and the record going in.

    Records and rest look only at strictly earlier days of the season; a game
    without a date has none and counts towards no other row.
    """
    sides = (lines.where(F.col("team_abbreviation").isNotNull()).groupBy("game_id", "team_abbreviation")
             .agg(F.coalesce(F.sum("pts"), F.lit(0)).alias("pts"), F.min("season").alias("season"),
                  F.coalesce(F.bool_or("home_game"), F.lit(False)).alias("home")))
    # A game has at most as many sides as there are teams.
    games = (sides.groupBy("game_id").agg(F.min("season").alias("season"), F.collect_list(
        F.struct("team_abbreviation", "pts", "home")).alias("t")).where(F.size("t") == 2))
    pair = [F.struct(F.col("t")[i]["team_abbreviation"].alias("team_abbreviation"),
                     F.col("t")[1 - i]["team_abbreviation"].alias("opponent"), F.col("t")[i]["home"].alias("home"),
                     F.col("t")[i]["pts"].alias("pts"), F.col("t")[1 - i]["pts"].alias("opp_pts")) for i in (0, 1)]
    dates = (scoreboards.select("game_date", F.explode("game_header").alias("h"))
             .groupBy(F.col("h.GAME_ID").alias("game_id")).agg(F.max("game_date").alias("game_date")))
    log = (games.select("game_id", "season", F.inline(F.array(*pair))).join(dates, "game_id", "left")
           .withColumn("won", F.when(F.col("pts") != F.col("opp_pts"), F.col("pts") > F.col("opp_pts"))))
    dated = F.col("game_date").isNotNull()
    before = (Window.partitionBy("season", "team_abbreviation", dated).orderBy(F.unix_date("game_date"))
              .rangeBetween(Window.unboundedPreceding, -1))
    return log.select(
        "season", "game_date", "game_id", "team_abbreviation", "opponent", "home", "pts", "opp_pts", "won",
        F.when(dated, F.datediff("game_date", F.max("game_date").over(before))).alias("rest_days"),
        F.when(dated, F.count_if("won").over(before)).alias("wins_before"),
        F.when(dated, F.count_if(~F.col("won")).over(before)).alias("losses_before"))
