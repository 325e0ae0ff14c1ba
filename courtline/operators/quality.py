"""Data-quality reports over the feed: duplicates, late documents, namesakes and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.paths import game_day_from_path, game_id_from_path, is_game_json

MICROS_PER_HOUR = 3_600_000_000


def _micros_since_midnight_of(ts, day):
    """Microseconds from the start of ``day`` to the zone-less timestamp ``ts``.

    Built from calendar fields, so the session time zone plays no part.
    """
    days = F.datediff(F.to_date(ts), day).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), ts)
    of_day = ((F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
              + (seconds * 1_000_000).cast("bigint"))
    return days * 86_400_000_000 + of_day


def duplicate_player_lines(raw_lines: DataFrame) -> DataFrame:
    """(game id, player id text) pairs found in more than one row, and whether the rows are identical.

    Exact copies collapse in a first, map-side-combined aggregation, so a pair
    copied very many times costs one row per partition in the shuffle.
    """
    cols = raw_lines.columns
    exact = raw_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (exact.groupBy("game_id", "player_id").agg(
        F.sum("_n").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("copies") > 1))


def games_under_several_paths(files: DataFrame) -> DataFrame:
    """Game ids whose document is stored under two or more distinct ``.json`` paths."""
    paths = (files.select("path").where(is_game_json("path")).distinct()
             .select(game_id_from_path("path").alias("game_id"), "path"))
    return (paths.groupBy("game_id").agg(F.sort_array(F.collect_list("path")).alias("paths"))
            .where(F.size("paths") >= 2))


def late_arrivals(files: DataFrame, lag_days: int = 3) -> DataFrame:
    """Documents stored more than ``lag_days`` days after the start of their game day."""
    docs = (files.select("path", "stored_at").where(is_game_json("path")).distinct()
            .withColumn("game_day", game_day_from_path("path")))
    elapsed = _micros_since_midnight_of(F.col("stored_at"), F.col("game_day"))
    return (docs.where(elapsed > lag_days * 24 * MICROS_PER_HOUR)
            .select("path", "game_day", "stored_at",
                    F.floor(elapsed / MICROS_PER_HOUR).cast("bigint").alias("lag_hours")))


def season_row_counts(lines: DataFrame) -> DataFrame:
    """Per-season lines, games, players and lines without minutes of a built box table."""
    return lines.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("player_id").alias("players"),
        F.count_if(F.col("min").isNull()).alias("no_minutes"))


def bio_box_points_check(bio_rows: DataFrame, season_totals: DataFrame) -> DataFrame:
    """Listed season points average next to the one computed from box lines."""
    bio = bio_rows.where(F.col("pts").isNotNull()).select(
        "player_id", "season", F.col("pts").cast("double").alias("bio_pts"))
    box = season_totals.select("player_id", "season", F.col("ppg").alias("box_ppg"))
    return (bio.join(box, ["player_id", "season"])
            .select("player_id", "season", "bio_pts", "box_ppg",
                    (F.col("box_ppg") - F.col("bio_pts")).alias("diff")))


def box_arithmetic_check(lines: DataFrame) -> DataFrame:
    """One row per line and broken rule: the figure found and the one that the others of the line give.

    A rule with a missing figure does not apply.  ``fga`` must be an integer here.
    """
    n = {c: F.col(c).cast("bigint") for c in ("pts", "reb", "oreb", "dreb", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta")}
    equal = [("points", n["pts"], 2 * n["fgm"] + n["fg3m"] + n["ftm"]), ("rebounds", n["reb"], n["oreb"] + n["dreb"])]
    at_most = [("field_goals", "fgm", "fga"), ("threes", "fg3m", "fg3a"), ("free_throws", "ftm", "fta"),
               ("threes_made", "fg3m", "fgm"), ("threes_tried", "fg3a", "fga")]
    rules = [(rule, found, expected, found != expected) for rule, found, expected in equal]
    rules += [(rule, n[a], n[b], n[a] > n[b]) for rule, a, b in at_most]
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), found.alias("found"), expected.alias("expected"),
                              broken.alias("broken")) for rule, found, expected, broken in rules])
    return (lines.select("season", "game_id", "player_id", F.inline(rows)).where("broken").drop("broken"))
