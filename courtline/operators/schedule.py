"""Scoreboards: the games each day lists, the archive work list and schedule checks.

A scoreboard fetch lists a day's games as ``game_header`` elements; a fetch
can fail (null list) or be repeated.  These transforms turn the fetches into
the list of documents to archive and report what cannot be keyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.calendar import next_day, previous_day, season_label, season_of_date
from courtline.functions.paths import archive_key, matchup_from_gamecode


def header_elements(days: DataFrame) -> DataFrame:
    """One row per listed game: the fetch's id, day and time, the element ``h`` and its position."""
    return days.select("fetch_id", "game_date", "fetched_at",
                       F.posexplode("game_header").alias("pos", "h"))


def reject_bad_game_headers(days: DataFrame) -> DataFrame:
    """Failed fetches and elements that cannot produce an archive key, with the reason."""
    failed = days.where(F.col("game_header").isNull()).select(
        "fetch_id", "game_date",
        F.lit(None).cast("string").alias("game_id"),
        F.lit(None).cast("string").alias("gamecode"),
        F.lit("no_header").alias("reason"))
    h = F.col("h")
    reason = (F.when(h["GAME_ID"].isNull(), F.lit("no_game_id"))
              .when(matchup_from_gamecode(h["GAMECODE"]).isNull(), F.lit("bad_gamecode")))
    bad = (header_elements(days)
           .select("fetch_id", "game_date", h["GAME_ID"].alias("game_id"),
                   h["GAMECODE"].alias("gamecode"), reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    return failed.unionByName(bad)


def game_manifest(days: DataFrame) -> DataFrame:
    """Each valid (day, game id) once, with its season label and archive key.

    When fetches of one day disagree, the element from the latest fetch wins.
    """
    h = F.col("h")
    valid = (header_elements(days)
             .where(h["GAME_ID"].isNotNull() & matchup_from_gamecode(h["GAMECODE"]).isNotNull()))
    order = F.struct("fetched_at", "fetch_id", "pos")
    latest = (valid.groupBy("game_date", h["GAME_ID"].alias("game_id"))
              .agg(F.max_by(F.struct(h["SEASON"].alias("season"), h["GAMECODE"].alias("code")), order)
                   .alias("w")))
    matchup = matchup_from_gamecode("w.code")
    return latest.select(
        "game_date", "game_id",
        F.col("w.season").alias("season"),
        season_label("w.season").alias("season_label"),
        matchup.alias("matchup"),
        archive_key("w.season", "game_date", "game_id", matchup).alias("key"),
    )


def manifest_for_day(manifest: DataFrame, day) -> DataFrame:
    """Manifest rows of one game day."""
    return manifest.where(F.col("game_date") == F.lit(day).cast("date"))


def day_calendar(spark, start, end) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, as ``day``; empty when start is later."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("a"), F.lit(end).cast("date").alias("b"))
    return bounds.select(F.explode(F.when(F.col("a") <= F.col("b"), F.sequence("a", "b"))).alias("day"))


def season_manifest(spark, first: int, last: int) -> DataFrame:
    """Every season from ``first`` to ``last`` inclusive with its label and bio archive key."""
    from courtline.functions.paths import bio_archive_key

    seasons = spark.range(first, last + 1).select(F.col("id").cast("int").alias("season"))
    return seasons.select("season", season_label("season").alias("season_label"),
                          bio_archive_key("season").alias("key"))


def day_span(days: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest ``game_date``, inclusive.

    The span is bounded by the calendar, not by the data volume.
    """
    bounds = days.agg(F.min("game_date").alias("a"), F.max("game_date").alias("b"))
    seq = F.when(F.col("a") <= F.col("b"), F.sequence("a", "b"))
    return bounds.select(F.explode(seq).alias("day"))


def scoreboard_gaps(days: DataFrame) -> DataFrame:
    """Days in the span with no successful fetch, with the number of attempts."""
    per_day = days.groupBy(F.col("game_date").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("game_header").alias("good"))
    return (day_span(days).join(per_day, "day", "left")
            .where(F.coalesce(F.col("good"), F.lit(0)) == 0)
            .select("day", F.coalesce("attempts", F.lit(0)).alias("attempts")))


def games_per_day(days: DataFrame) -> DataFrame:
    """Distinct listed game ids per day over all fetches, zero for days without games."""
    listed = (header_elements(days).select(F.col("game_date").alias("day"), F.col("h.GAME_ID").alias("g"))
              .groupBy("day").agg(F.count_distinct("g").alias("games")))
    return (day_span(days).join(listed, "day", "left")
            .select("day", season_of_date("day").alias("season"),
                    F.coalesce("games", F.lit(0)).alias("games")))


def check_date_parts(df: DataFrame, year: str, month: str, day: str) -> DataFrame:
    """Add ``day`` (or null), ``ok`` and the neighbouring days for text date parts."""
    from courtline.functions.calendar import date_from_parts

    d = date_from_parts(year, month, day)
    return (df.withColumn("day", d)
            .withColumn("ok", F.col("day").isNotNull())
            .withColumn("prev_day", previous_day("day"))
            .withColumn("next_day", next_day("day")))


def missing_game_documents(manifest: DataFrame, archived_game_ids: DataFrame,
                           exported_game_ids: DataFrame) -> DataFrame:
    """Manifest games with neither a usable archived document nor legacy lines.

    Both id sets are reduced to distinct ids before the anti-joins.
    """
    have = archived_game_ids.unionByName(exported_game_ids).distinct()
    return manifest.join(have, "game_id", "left_anti").select("game_date", "game_id", "key")
