"""The daily load: put the games of some days into an existing box-score table and report on each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import games, schedule
from courtline.operators.versions import latest_versions
from courtline.plans.games import classified_once, import_box_lines_into
from courtline.plans.schedule import _MANIFEST
from courtline.plans.sqlparts import CLASSIFIED_DOCS_CTE
from courtline.sources.raw import read_table
from courtline.sources.seasons import write_seasons
from courtline.workspace import new_work_dir


def load_game_days(spark: SparkSession, root: str, first_date: dt.date | None = None,
                   last_date: dt.date | None = None, table: str | None = None) -> DataFrame:
    """Load the games scheduled from ``first_date`` to ``last_date`` into the box table at ``table``.

    A loaded game's lines replace its earlier ones; all other games stay.  Without
    dates every scheduled day is loaded; without a table, the imported legacy
    lines are the table to add to.  Only the documents of these games are decoded, and
    only the seasons that hold them are written.

    Returns (game_date, game_id, key, status, lines) for each scheduled game:
    ``loaded``, ``all_star`` (left out), ``unusable`` (damaged document), ``held``
    (no document, but the table has its lines) or ``missing``.
    """
    if table is None:
        table = f"{new_work_dir(spark, 'daily-load')}/box_scores"
        import_box_lines_into(spark, root, table)
    days = read_table(spark, root, "scoreboard_days")
    if first_date is not None:
        days = days.where(F.col("game_date") >= F.lit(first_date))
    if last_date is not None:
        days = days.where(F.col("game_date") <= F.lit(last_date))
    manifest = schedule.game_manifest(days).select("game_date", "game_id", "key")

    files = read_table(spark, root, "game_files").select("path", "stored_at", "body")
    wanted = files.join(manifest.select(F.col("key").alias("path")).distinct(), "path", "left_semi")
    classified = classified_once(latest_versions(wanted, "path"))
    present = spark.read.parquet(table)
    status = (F.when(F.col("reason").isNotNull(), "unusable").when(F.col("all_star").isNotNull(), "all_star")
              .when(F.col("path").isNotNull(), "loaded").when(F.col("known"), "held").otherwise("missing"))
    known = present.select("game_id").distinct().withColumn("known", F.lit(True))
    report = (manifest.join(classified, manifest["key"] == classified["path"], "left").join(known, "game_id", "left")
              .withColumn("status", status)
              .select("game_date", "game_id", "key", "status",
                      F.when(F.col("status") == "loaded", F.size("players")).otherwise(0).cast("long").alias("lines")))
    # The report looks at the table before the load, so it is kept before anything is written.
    kept = new_work_dir(spark, "load-report")
    report.write.parquet(kept)
    report = spark.read.parquet(kept)

    last = (report.where("status = 'loaded'").groupBy("game_id")
            .agg(F.max(F.struct("game_date", "key")).alias("last")).select("game_id", F.col("last.key").alias("path")))
    chosen = classified.join(last, "path", "left_semi")
    _replace_games(present, games.player_lines(chosen), last.select("game_id"), table)
    return report


def _replace_games(present: DataFrame, lines: DataFrame, loaded: DataFrame, table: str) -> None:
    """Write the seasons in which loaded games have old or new lines."""
    spark = present.sparkSession
    fresh = new_work_dir(spark, "loaded-lines")
    lines.write.parquet(fresh)
    lines = spark.read.parquet(fresh)
    old = present.select("season", "game_id").join(loaded, "game_id", "left_semi").select("season")
    touched = sorted(r.season for r in old.union(lines.select("season")).distinct().collect())
    stay = present.where(F.col("season").isin(touched)).join(loaded, "game_id", "left_anti")
    write_seasons(stay.select(*lines.columns).unionByName(lines), table, mode="replace", seasons=touched, cluster=["game_id"])


LOAD_GAME_DAYS_SQL = f"""WITH {_MANIFEST}, {CLASSIFIED_DOCS_CTE},
judged AS (
  SELECT m.game_date, m.game_id, m.key, d.body,
    CASE WHEN d.reason IS NOT NULL THEN 'unusable'
         WHEN coalesce(json_extract_string(d.body, '$.TeamStats[0].TEAM_CITY') = 'Team', false)
              OR d.home IN ('WST', 'EST') THEN 'all_star'
         WHEN d.path IS NOT NULL THEN 'loaded'
         WHEN m.game_id IN (SELECT game_id FROM box_lines WHERE game_id IS NOT NULL) THEN 'held'
         ELSE 'missing' END AS status
  FROM manifest m LEFT JOIN classified_docs d ON d.path = m.key)
SELECT game_date, game_id, key, status,
  CASE WHEN status = 'loaded' THEN json_array_length(body, '$.PlayerStats') ELSE 0 END::BIGINT AS lines
FROM judged"""
