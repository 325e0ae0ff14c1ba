"""Jobs over the stored scoreboards: the archive work list and schedule checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.calendar import format_dates
from courtline.functions.paths import game_id_from_path
from courtline.operators import schedule
from courtline.operators.bios import current_listings, decode_bios
from courtline.operators.games import current_game_documents, decode_games
from courtline.sources.raw import read_table


def game_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each valid listed game with its season label and archive key."""
    return schedule.game_manifest(read_table(spark, root, "scoreboard_days"))


def reject_bad_game_headers(spark: SparkSession, root: str) -> DataFrame:
    """Failed fetches and game headers that cannot be keyed."""
    return schedule.reject_bad_game_headers(read_table(spark, root, "scoreboard_days"))


def yesterday_game_manifest(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """The manifest of the day before ``run_date``.

    Without a run date the job acts as the daily run that follows the latest
    stored scoreboard day.
    """
    days = read_table(spark, root, "scoreboard_days")
    if run_date is None:
        latest = days.agg(F.max("game_date")).first()[0]
        run_date = latest + dt.timedelta(days=1) if latest is not None else dt.date.today()
    day = run_date - dt.timedelta(days=1)
    return (schedule.manifest_for_day(schedule.game_manifest(days), day)
            .select("game_date", "game_id", "season_label", "key"))


def missing_game_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled games with neither a usable archived document nor legacy lines."""
    manifest = schedule.game_manifest(read_table(spark, root, "scoreboard_days"))
    docs = decode_games(current_game_documents(read_table(spark, root, "game_files")))
    archived = (docs.where(F.col("reason").isNull() | (F.col("reason") == "no_team_stats"))
                .where(F.col("doc")["PlayerStats"].isNotNull())
                .select(game_id_from_path("path").alias("game_id")))
    exported = (read_table(spark, root, "box_lines").where(F.col("game_id").isNotNull())
                .select("game_id"))
    return schedule.missing_game_documents(manifest, archived, exported)


def plan_fetches(spark: SparkSession, root: str, first_date: dt.date | None = None,
                 last_date: dt.date | None = None) -> DataFrame:
    """(kind, request, season_label, key): every request to the feed that the days from ``first_date`` to ``last_date`` still need.

    ``scoreboard``: a day without a successful fetch, as month/day/year.  ``game``:
    the id of a scheduled game without a usable document.  ``bio``: the start year of
    a season without a usable listing.  By default the days are those of the stored
    scoreboards.
    """
    days = read_table(spark, root, "scoreboard_days")
    if first_date is None or last_date is None:
        span = days.agg(F.min("game_date"), F.max("game_date")).first()
        first_date, last_date = first_date or span[0], last_date or span[1]
    if first_date is None or first_date > last_date:
        return spark.createDataFrame([], "kind string, request string, season_label string, key string")
    fetched = days.where(F.col("game_header").isNotNull()).select(F.col("game_date").alias("day"))
    text = F.lit(None).cast("string")
    scoreboards = (schedule.day_calendar(spark, first_date, last_date).join(fetched, "day", "left_anti")
                   .select(F.lit("scoreboard").alias("kind"), format_dates("day")["request_date"].alias("request"),
                           text.alias("season_label"), text.alias("key")))
    missing = missing_game_documents(spark, root).where(F.col("game_date").between(F.lit(first_date), F.lit(last_date)))
    labels = schedule.game_manifest(days).select("game_date", "game_id", "season_label")
    latest = (missing.join(labels, ["game_date", "game_id"]).groupBy("game_id")
              .agg(F.max_by(F.struct("season_label", "key"), "game_date").alias("v")))
    games = latest.select(F.lit("game").alias("kind"), F.col("game_id").alias("request"), "v.season_label", "v.key")
    bounds = [d.year - (d.month < 10) for d in (first_date, last_date)]
    listed = decode_bios(current_listings(read_table(spark, root, "bio_docs"))).where("reason is null").select("season")
    bios = (schedule.season_manifest(spark, *bounds).join(listed, "season", "left_anti")
            .select(F.lit("bio").alias("kind"), F.col("season").cast("string").alias("request"), "season_label", "key"))
    return scoreboards.union(games).union(bios)


def scoreboard_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days in the scoreboard span without a successful fetch."""
    return schedule.scoreboard_gaps(read_table(spark, root, "scoreboard_days"))


def games_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Games listed per day, zero for days without games."""
    return schedule.games_per_day(read_table(spark, root, "scoreboard_days"))


_ELEMENTS = """
elements AS (
  SELECT fetch_id, game_date, fetched_at, unnest(game_header) AS h,
    unnest(range(len(game_header))) AS pos
  FROM scoreboard_days WHERE game_header IS NOT NULL)"""

_MANIFEST = f"""{_ELEMENTS},
valid AS (SELECT * FROM elements
          WHERE h.GAME_ID IS NOT NULL AND h.GAMECODE IS NOT NULL AND len(string_split(h.GAMECODE, '/')) = 2),
won AS (SELECT game_date, h.GAME_ID AS game_id, arg_max(h, (fetched_at, fetch_id, pos)) AS w
        FROM valid GROUP BY game_date, h.GAME_ID),
manifest AS (
  SELECT game_date, game_id, w.SEASON AS season,
    CAST(TRY_CAST(nullif(regexp_extract(w.SEASON, '^([+-]?[0-9]+)', 1), '') AS INTEGER) AS VARCHAR) || '-' ||
      right(CAST(TRY_CAST(nullif(regexp_extract(w.SEASON, '^([+-]?[0-9]+)', 1), '') AS INTEGER) + 1 AS VARCHAR), 2)
      AS season_label,
    split_part(w.GAMECODE, '/', 2) AS matchup,
    'box_score/' || w.SEASON || '/' || strftime(game_date, '%Y/%m/%d') || '/' || game_id || '-'
      || split_part(w.GAMECODE, '/', 2) || '.json' AS key
  FROM won)"""

GAME_MANIFEST_SQL = f"""WITH {_MANIFEST}
SELECT * FROM manifest"""

REJECT_BAD_GAME_HEADERS_SQL = f"""WITH {_ELEMENTS}
SELECT fetch_id, game_date, NULL::VARCHAR AS game_id, NULL::VARCHAR AS gamecode, 'no_header' AS reason
FROM scoreboard_days WHERE game_header IS NULL
UNION ALL
SELECT fetch_id, game_date, h.GAME_ID, h.GAMECODE,
  CASE WHEN h.GAME_ID IS NULL THEN 'no_game_id' ELSE 'bad_gamecode' END
FROM elements
WHERE h.GAME_ID IS NULL OR h.GAMECODE IS NULL OR len(string_split(h.GAMECODE, '/')) <> 2"""

YESTERDAY_GAME_MANIFEST_SQL = f"""WITH {_MANIFEST}
SELECT game_date, game_id, season_label, key FROM manifest
WHERE game_date = (SELECT max(game_date) FROM scoreboard_days)"""

MISSING_GAME_DOCUMENTS_SQL = f"""WITH {_MANIFEST},
current_docs AS (
  SELECT path, arg_max(body, stored_at) AS body FROM game_files WHERE path LIKE '%.json' GROUP BY path),
archived AS (
  SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)-', 1) AS game_id FROM current_docs
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.PlayerStats'), 'NULL') = 'ARRAY')
SELECT game_date, game_id, key FROM manifest
WHERE game_id NOT IN (SELECT game_id FROM archived)
  AND game_id NOT IN (SELECT game_id FROM box_lines WHERE game_id IS NOT NULL)"""

_SPAN = """span AS (SELECT CAST(unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY)) AS DATE) AS day
          FROM scoreboard_days)"""

SCOREBOARD_GAPS_SQL = f"""WITH {_SPAN},
per_day AS (SELECT game_date AS day, count(*) AS attempts, count(game_header) AS good
            FROM scoreboard_days GROUP BY game_date)
SELECT s.day, coalesce(p.attempts, 0) AS attempts FROM span s LEFT JOIN per_day p USING (day)
WHERE coalesce(p.good, 0) = 0"""

GAMES_PER_DAY_SQL = f"""WITH {_SPAN}, {_ELEMENTS},
listed AS (SELECT game_date AS day, count(DISTINCT h.GAME_ID) AS games FROM elements GROUP BY game_date)
SELECT s.day, CAST(year(s.day) - CASE WHEN month(s.day) < 10 THEN 1 ELSE 0 END AS INTEGER) AS season,
  coalesce(l.games, 0) AS games
FROM span s LEFT JOIN listed l USING (day)"""

PLAN_FETCHES_SQL = f"""WITH {_MANIFEST},
span AS (SELECT min(game_date) AS a, max(game_date) AS b FROM scoreboard_days),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
missing AS ({MISSING_GAME_DOCUMENTS_SQL}),
seasons AS (SELECT unnest(range(year(a) - (month(a) < 10)::INT, year(b) - (month(b) < 10)::INT + 1)) AS season FROM span),
listings AS (SELECT season, arg_max(body, stored_at) AS body FROM bio_docs GROUP BY listing, season),
listed AS (SELECT season FROM listings
           WHERE coalesce(json_valid(body), false) AND json_type(body, '$.LeagueDashPlayerBioStats') = 'ARRAY')
SELECT 'scoreboard' AS kind, strftime(day, '%-m/%-d/%Y') AS request, NULL::VARCHAR AS season_label, NULL::VARCHAR AS key
FROM days WHERE day NOT IN (SELECT game_date FROM scoreboard_days WHERE game_header IS NOT NULL)
UNION ALL
SELECT 'game', game_id, arg_max(season_label, game_date), arg_max(key, game_date)
FROM missing JOIN manifest USING (game_date, game_id, key) GROUP BY game_id
UNION ALL
SELECT 'bio', season::VARCHAR, season::VARCHAR || '-' || right((season + 1)::VARCHAR, 2),
  'player/player_bio_stats/' || season::VARCHAR || '.json'
FROM seasons WHERE season NOT IN (SELECT season FROM listed)"""
