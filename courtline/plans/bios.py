"""Jobs over the stored player-bio listings: current copies, the bio build and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import bios, quality
from courtline.operators.seasons import season_totals
from courtline.operators.versions import latest_versions
from courtline.plans.careers import typed_lines
from courtline.plans.sqlparts import TYPED_LINES_CTE, lenient_int_sql
from courtline.schemas import BIO_COLUMNS, BIO_NAMES
from courtline.sources.csv import read_bio_csv, write_bio_csv
from courtline.sources.raw import read_table
from courtline.sources.seasons import has_data, write_seasons
from courtline.workspace import new_work_dir

DEFAULT_FIRST, DEFAULT_LAST = 1996, 2018


def latest_bio_listings(spark: SparkSession, root: str) -> DataFrame:
    """The current copy of each listing and how many distinct copies were stored."""
    docs = read_table(spark, root, "bio_docs").select("listing", "season", "stored_at", "body")
    return (latest_versions(docs, "listing", count_as="copies")
            .select("listing", "season", "stored_at", "body", "copies"))


def current_bio_entries(spark: SparkSession, root: str) -> DataFrame:
    """Typed entries of the current copy of every usable listing."""
    return bios.bio_entries(bios.decode_bios(bios.current_listings(read_table(spark, root, "bio_docs"))))


def build_player_bios_into(spark: SparkSession, root: str, out: str, first: int | None = DEFAULT_FIRST,
                           last: int | None = DEFAULT_LAST, drop_nameless: bool = False) -> DataFrame:
    """Write the typed bio table at ``out/player_bios`` (rows ordered by player id within a
    season) and unusable listings at ``out/rejects``."""
    listings = read_table(spark, root, "bio_docs")
    if first is not None:
        listings = listings.where(F.col("season") >= first)
    if last is not None:
        listings = listings.where(F.col("season") <= last)
    decoded = bios.decode_bios(bios.current_listings(listings))
    entries = bios.bio_entries(decoded)
    if drop_nameless:
        entries = bios.drop_nameless(entries)
    rejects = decoded.where(F.col("reason").isNotNull()).select("listing", "stored_at", "reason", "season")
    return write_player_bios(entries, rejects, out, first, last)


def write_player_bios(entries: DataFrame, rejects: DataFrame, out: str, first: int | None, last: int | None) -> DataFrame:
    """Replace the seasons in [first, last] of the bio table and of its rejects below ``out``."""
    span = range(first, last + 1) if first is not None and last is not None else None
    write_seasons(bios.bio_table(entries), f"{out}/player_bios", mode="replace", seasons=span,
                  cluster=["player_id"], in_order=True)
    write_seasons(rejects, f"{out}/rejects", mode="replace", seasons=span)
    return entries.sparkSession.read.parquet(f"{out}/player_bios").select(*BIO_NAMES, "season")


def build_player_bios(spark: SparkSession, root: str) -> DataFrame:
    """Typed, season-partitioned bio table for the default season range."""
    return build_player_bios_into(spark, root, new_work_dir(spark, "bio-build"))


def drop_nameless_players(spark: SparkSession, root: str) -> DataFrame:
    """The bio build over all seasons without entries whose name is null or empty."""
    entries = bios.drop_nameless(current_bio_entries(spark, root))
    return entries.select("player_id", "player_name", "season")


def player_season_updates(spark: SparkSession, root: str) -> DataFrame:
    """Typed entries of every usable version of every listing, ready to merge."""
    return bios.bio_entries(bios.decode_bios(read_table(spark, root, "bio_docs")))


def upsert_player_seasons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all listing versions into the per-(player, season) table at ``out``; the newest version wins.

    By default a fresh table is made.
    """
    table = out or new_work_dir(spark, "player-seasons")
    current = spark.read.parquet(table) if has_data(spark, table) else None
    merged = bios.merge_player_seasons(current, player_season_updates(spark, root))
    write_seasons(merged, table, mode="replace", cluster=["player_id"])
    return spark.read.parquet(table).select("player_id", "season", "games_played", "pts", "stored_at")


def export_bio_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the bio table (all seasons) to ``out`` as headerless CSV per season and read it back."""
    out = out or new_work_dir(spark, "bio-csv")
    table = bios.bio_table(current_bio_entries(spark, root))
    write_bio_csv(table, out)
    return read_bio_csv(spark, out).select("player_id", "player_name", "college", "pts", "season")


def bio_box_points_check(spark: SparkSession, root: str) -> DataFrame:
    """Listed points per game next to the average computed from the legacy lines."""
    listed = bios.merge_player_seasons(None, player_season_updates(spark, root))
    return quality.bio_box_points_check(listed, season_totals(typed_lines(spark, root)))


def player_season_bio_join(spark: SparkSession, root: str) -> DataFrame:
    """Per player and season, the current bio row next to the totals of the legacy lines; either may be missing."""
    listed = bios.merge_player_seasons(None, player_season_updates(spark, root)).select(*BIO_NAMES, "season")
    totals = season_totals(typed_lines(spark, root))
    return bios.beside_totals(listed, totals)


def _entry_sql(key: str, kind: str) -> str:
    v = f"json_extract_string(e, '$.{key}')"
    if kind == "int":
        return lenient_int_sql(v)
    if kind.startswith("decimal"):
        return f"TRY_CAST(trim({v}) AS DECIMAL(10,5))"
    return v


_ENTRY_COLS = ", ".join(f'{_entry_sql(key, kind)} AS "{name}"' for name, key, kind in BIO_COLUMNS)

# Typed entries of every usable listing version, with list position, as CTE all_entries.
_ALL_ENTRIES = f"""
usable AS (
  SELECT listing, season, stored_at,
    from_json(json_extract(body, '$.LeagueDashPlayerBioStats'), '["json"]') AS l
  FROM (SELECT DISTINCT * FROM bio_docs)
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.LeagueDashPlayerBioStats'), 'NULL') = 'ARRAY'),
flat AS (SELECT listing, season, stored_at, unnest(l) AS e, unnest(range(len(l))) AS pos FROM usable),
all_entries AS (SELECT {_ENTRY_COLS}, season, listing, stored_at, pos FROM flat)"""

_CURRENT_ENTRIES = f"""{_ALL_ENTRIES},
latest AS (SELECT listing, max(stored_at) AS stored_at FROM bio_docs GROUP BY listing),
current_entries AS (SELECT a.* FROM all_entries a JOIN latest USING (listing, stored_at))"""

LATEST_BIO_LISTINGS_SQL = """
SELECT listing, arg_max(season, stored_at) AS season, max(stored_at) AS stored_at,
  arg_max(body, stored_at) AS body, count(DISTINCT stored_at) AS copies
FROM bio_docs GROUP BY listing"""

BUILD_PLAYER_BIOS_SQL = f"""WITH {_CURRENT_ENTRIES}
SELECT {", ".join('"' + n + '"' for n in BIO_NAMES)}, season FROM current_entries
WHERE season BETWEEN 1996 AND 2018"""

DROP_NAMELESS_PLAYERS_SQL = f"""WITH {_CURRENT_ENTRIES}
SELECT player_id, player_name, season FROM current_entries
WHERE player_name IS NOT NULL AND player_name <> ''"""

_UPSERT = f"""{_ALL_ENTRIES},
merged AS (SELECT player_id, season,
             arg_max(games_played, (stored_at, listing, pos)) AS games_played,
             arg_max(pts, (stored_at, listing, pos)) AS pts, max(stored_at) AS stored_at
           FROM all_entries WHERE player_id IS NOT NULL GROUP BY player_id, season)"""

UPSERT_PLAYER_SEASONS_SQL = f"""WITH {_UPSERT}
SELECT player_id, season, games_played, pts, stored_at FROM merged"""

EXPORT_BIO_CSV_SQL = f"""WITH {_CURRENT_ENTRIES}
SELECT player_id, nullif(player_name, '') AS player_name, nullif(college, '') AS college, pts, season
FROM current_entries"""

BIO_BOX_POINTS_CHECK_SQL = f"""WITH {TYPED_LINES_CTE}, {_UPSERT},
box AS (SELECT player_id, season, avg(pts) AS box_ppg FROM typed_lines
        WHERE player_id IS NOT NULL GROUP BY player_id, season)
SELECT m.player_id, m.season, CAST(m.pts AS DOUBLE) AS bio_pts, b.box_ppg,
  b.box_ppg - CAST(m.pts AS DOUBLE) AS diff
FROM merged m JOIN box b ON m.player_id = b.player_id AND m.season = b.season
WHERE m.pts IS NOT NULL"""
