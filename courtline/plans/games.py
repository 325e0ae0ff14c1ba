"""Jobs over the game-document archive: current versions, the box-score build and its checks.

The build decodes each current document once, writes the decoded rows to a
work table (cutting lineage and giving executors a restart point), and
derives the player lines and the rejects from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.paths import is_game_json
from courtline.functions.payloads import encode_payload
from courtline.operators import comparison, games, player_games as clean, quality, ratings
from courtline.operators.bios import current_listings, decode_bios
from courtline.operators.versions import latest_versions
from courtline.plans.careers import typed_lines
from courtline.plans.sqlparts import BUILT_LINES_CTE, CLASSIFIED_DOCS_CTE, TYPED_LINES_CTE
from courtline.schemas import BOX_NAMES, LINES_DOCUMENT
from courtline.sources.archive import archive_payloads, publish_dataset as publish_table, read_archive
from courtline.sources.csv import read_box_csv, write_box_csv
from courtline.sources.raw import read_table
from courtline.sources.seasons import cluster_by_season, write_seasons
from courtline.workspace import new_work_dir

DEFAULT_FIRST, DEFAULT_LAST = 1996, 2018


def latest_game_documents(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every stored path, with the number of versions seen."""
    files = read_table(spark, root, "game_files").select("path", "stored_at", "body")
    return latest_versions(files, "path", count_as="versions")


def classified_documents(spark: SparkSession, root: str, first: int | None = None,
                     last: int | None = None, home_first: bool = True, seasons=None) -> DataFrame:
    """Current game documents decoded and classified, materialised once in a work table.

    Season bounds and sets are applied to the archive keys before any decoding.
    """
    files = read_table(spark, root, "game_files")
    return classified_once(games.current_game_documents(files, first, last, seasons), home_first)


def classified_once(docs: DataFrame, home_first: bool = True) -> DataFrame:
    """Current documents decoded and classified, kept in a work table so that each is parsed once."""
    path = new_work_dir(docs.sparkSession, "classified-games")
    games.classify_games(games.decode_games(docs), home_first).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def build_box_scores_into(spark: SparkSession, root: str, out: str, first: int | None = DEFAULT_FIRST,
                          last: int | None = DEFAULT_LAST, home_first: bool = True,
                          strict: bool = False) -> DataFrame:
    """Build the typed box table at ``out/box_scores`` and its rejects at ``out/rejects``.

    Only the seasons in [first, last] are replaced (emptied when they have no
    usable game); other seasons already under ``out`` stay as they are.  With
    ``strict`` an unusable document fails the build before anything is written.
    """
    return write_box_scores(classified_documents(spark, root, first, last, home_first), out, first, last, strict)


def write_box_scores(classified: DataFrame, out: str, first: int | None, last: int | None,
                     strict: bool = False) -> DataFrame:
    """Replace the seasons in [first, last] below ``out`` by what classified documents give."""
    spark = classified.sparkSession
    if strict:
        bad = classified.where(F.col("reason").isNotNull()).select("path", "reason").limit(5).collect()
        if bad:
            raise ValueError(f"unusable game documents, for example {[tuple(r) for r in bad]}")
    lines = games.player_lines(classified)
    present = [r[0] for r in classified.where(F.col("reason").isNull() & F.col("all_star").isNull()
                                          & (F.size("players") > 0))
               .select("season").distinct().collect()]
    span = range(first, last + 1) if first is not None and last is not None else None
    write_seasons(lines, f"{out}/box_scores", mode="replace", seasons=span, present=present,
                  cluster=["game_id"])
    write_seasons(games.game_rejects(classified), f"{out}/rejects", mode="replace", seasons=span)
    return spark.read.parquet(f"{out}/box_scores").select(*BOX_NAMES, "season")


def build_box_scores(spark: SparkSession, root: str, first: int = DEFAULT_FIRST,
                     last: int = DEFAULT_LAST) -> DataFrame:
    """Typed, season-partitioned box-score table built from the archive."""
    return build_box_scores_into(spark, root, new_work_dir(spark, "box-build"), first, last)


def built_lines(spark: SparkSession, root: str) -> DataFrame:
    """Player lines of the archive over all seasons, without writing a table."""
    lines, _ = games.box_scores(read_table(spark, root, "game_files"))
    return lines


def bio_rejects(spark: SparkSession, root: str) -> DataFrame:
    listings = decode_bios(current_listings(read_table(spark, root, "bio_docs")))
    return listings.where(F.col("reason").isNotNull()).select(
        F.lit("bio").alias("source"), F.col("listing").cast("string").alias("name"), "stored_at", "reason")


def reject_bad_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current game and bio documents that cannot be used, with the reason."""
    files = read_table(spark, root, "game_files")
    classified = games.decode_games(games.current_game_documents(files))
    game_part = classified.where(F.col("reason").isNotNull()).select(
        F.lit("game").alias("source"), F.col("path").alias("name"), "stored_at", "reason")
    return game_part.unionByName(bio_rejects(spark, root))


def all_star_games(spark: SparkSession, root: str) -> DataFrame:
    """Archived games the all-star rule removes, with the rule that fired."""
    files = read_table(spark, root, "game_files")
    return games.all_star_games(games.classify_games(games.decode_games(games.current_game_documents(files))))


def games_under_several_paths(spark: SparkSession, root: str) -> DataFrame:
    """Game ids stored under more than one path."""
    return quality.games_under_several_paths(read_table(spark, root, "game_files"))


def late_arrivals(spark: SparkSession, root: str, lag_days: int = 3) -> DataFrame:
    """Documents stored more than ``lag_days`` after their game day."""
    return quality.late_arrivals(read_table(spark, root, "game_files"), lag_days)


def season_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Validation figures per season of the archive-built box table."""
    return quality.season_row_counts(built_lines(spark, root))


def import_box_lines_into(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Type the legacy lines and write them as a season-partitioned table at ``path``."""
    lines = cluster_by_season(typed_lines(spark, root), "game_id")
    lines.write.mode("overwrite").partitionBy("season").parquet(path)
    return spark.read.parquet(path).select(*BOX_NAMES, "season")


def import_box_lines(spark: SparkSession, root: str) -> DataFrame:
    """The legacy lines as the typed, season-partitioned box table."""
    return import_box_lines_into(spark, root, new_work_dir(spark, "box-import"))


def box_history(spark: SparkSession, root: str) -> DataFrame:
    """Archive-built lines and legacy lines in one season-partitioned table."""
    work = new_work_dir(spark, "box-history")
    history = cluster_by_season(built_lines(spark, root).unionByName(typed_lines(spark, root)), "game_id")
    history.write.partitionBy("season").parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history").select("season", "game_id", "player_id", "pts")


def player_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean line per player and game at ``out/player_games``; what cannot be merged is at ``out/quarantine``."""
    out = out or new_work_dir(spark, "player-games")
    work = new_work_dir(spark, "judged-lines")
    lines = clean.candidate_lines(newest_lines(spark, root), typed_lines(spark, root))
    clean.counted_lines(lines).write.parquet(f"{work}/counted")
    counted = spark.read.parquet(f"{work}/counted")
    # Most lines have no copy to be compared with.
    clean.judged_lines(counted.where("not alone").drop("alone")).write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    merged = judged.where("reason is null").drop("reason")
    for name, rows in (("player_games", counted.where("alone").drop("alone").unionByName(merged)),
                       ("quarantine", judged.where("reason is not null"))):
        present = [r[0] for r in rows.select("season").distinct().collect()]
        write_seasons(rows, f"{out}/{name}", mode="replace", seasons=range(DEFAULT_FIRST, DEFAULT_LAST + 1), present=present,
                      cluster=["game_id"])
    return spark.read.parquet(f"{out}/player_games").select(*BOX_NAMES, "season")


def newest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Player lines of the archive, for a game stored under several paths only those of the document written last.

    Every stored version is decoded where it is read and its lines are stored typed,
    so no step moves whole documents.  The few replaced documents are stored too,
    and Spark then sends their numbers to the lines.
    """
    work = new_work_dir(spark, "archive-lines")
    docs = read_table(spark, root, "game_files").select("path", "stored_at", "body").where(is_game_json("path"))
    games.document_lines(games.classify_games(games.decode_games(docs, LINES_DOCUMENT))).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    games.replaced_documents(lines).write.parquet(f"{work}/replaced")
    return lines.where("place is not null").join(spark.read.parquet(f"{work}/replaced"), "document", "left_anti")


def team_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Every team's games with opponent, score, rest and record going in."""
    return clean.team_game_log(player_games(spark, root), read_table(spark, root, "scoreboard_days"))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's scoring margin per season, plain and adjusted for its opponents."""
    return ratings.team_ratings(team_game_log(spark, root))


def compare_box_tables(spark: SparkSession, root: str, before: str | None = None, after: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Compare the box tables at ``before`` and ``after`` season by season, line by line.

    By default the table built from each path's first version is compared with the
    one built from its latest.  Lines without an equal partner are written to
    ``out/unpaired``, with the table they come from.
    """
    out = out or new_work_dir(spark, "comparison")
    if before is None:
        files = read_table(spark, root, "game_files").select("path", "stored_at", "body")
        stored = files.groupBy("path").agg(F.min(F.struct("stored_at", "body")).alias("v")).select("path", "v.*")
        docs = games.current_game_documents(stored, DEFAULT_FIRST, DEFAULT_LAST)
        before = f"{out}/before"
        write_box_scores(classified_once(docs), before, DEFAULT_FIRST, DEFAULT_LAST)
        before = f"{before}/box_scores"
    if after is None:
        build_box_scores_into(spark, root, f"{out}/after")
        after = f"{out}/after/box_scores"
    counted = comparison.unpaired_lines(*(spark.read.parquet(p).select(*BOX_NAMES, "season") for p in (before, after)))
    counted.write.parquet(f"{out}/counted")
    counted = spark.read.parquet(f"{out}/counted")
    comparison.without_partner(counted).write.parquet(f"{out}/unpaired")
    return comparison.compared_by_season(counted)


def rebuild_seasons(spark: SparkSession, root: str, seasons=None) -> DataFrame:
    """Start from the imported legacy table and rebuild the chosen seasons from the archive.

    Each season in the set is replaced by exactly what the archive gives for it
    (emptied if nothing); every other season keeps its rows.  By default the
    whole default build range is rebuilt.
    """
    chosen = sorted(set(seasons) if seasons is not None else range(DEFAULT_FIRST, DEFAULT_LAST + 1))
    work = new_work_dir(spark, "rebuild")
    import_box_lines_into(spark, root, f"{work}/box_scores")
    classified = classified_documents(spark, root, seasons=chosen)
    present = [r[0] for r in classified.where(F.col("reason").isNull() & F.col("all_star").isNull()
                                          & (F.size("players") > 0))
               .select("season").distinct().collect()]
    write_seasons(games.player_lines(classified), f"{work}/box_scores", mode="replace",
                  seasons=chosen, present=present, cluster=["game_id"])
    return spark.read.parquet(f"{work}/box_scores").select("season", "game_id", "player_id", "pts")


def export_box_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the imported box table to ``out`` as headerless CSV per season and read it back."""
    out = out or new_work_dir(spark, "box-csv")
    write_box_csv(typed_lines(spark, root), out)
    return read_box_csv(spark, out).select("player_id", "player_name", "game_id", "pts", "season")


def publish_dataset(spark: SparkSession, root: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Publish the imported box table to ``out`` (default: a fresh folder) and compare row counts per season."""
    work = new_work_dir(spark, "publish")
    import_box_lines_into(spark, root, f"{work}/source/box_score")
    return publish_table(spark, f"{work}/source/box_score", out or f"{work}/target/box_score", replace)


def archive_game_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the game documents into the JSON Lines archive at ``out`` (default: a new one), latest payload per key."""
    out = out or new_work_dir(spark, "archive")
    archive_payloads(read_table(spark, root, "game_files").select("path", "stored_at", "body"), out)
    return read_archive(spark, out).select("key", "payload", "season")


def encode_game_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Re-encode the decoded lists of each usable current document as JSON text, nulls kept."""
    files = read_table(spark, root, "game_files")
    decoded = games.decode_games(games.current_game_documents(files)).where(F.col("reason").isNull())
    doc = F.col("doc")
    return decoded.select(
        "path",
        encode_payload(doc["TeamStats"].alias("TeamStats"), doc["PlayerStats"].alias("PlayerStats"))
        .alias("payload"))


LATEST_GAME_DOCUMENTS_SQL = """
SELECT path, max(stored_at) AS stored_at, arg_max(body, stored_at) AS body,
  count(DISTINCT stored_at) AS versions
FROM game_files GROUP BY path"""

BUILD_BOX_SCORES_SQL = f"""WITH {BUILT_LINES_CTE}
SELECT * FROM built_lines WHERE season BETWEEN 1996 AND 2018"""

_BIO_CLASSIFIED = """
current_bios AS (
  SELECT listing, max(stored_at) AS stored_at, arg_max(body, stored_at) AS body
  FROM bio_docs GROUP BY listing),
classified_bios AS (
  SELECT listing, stored_at,
    CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparsable'
         WHEN coalesce(json_type(body, '$.LeagueDashPlayerBioStats'), 'NULL') <> 'ARRAY' THEN 'no_bio_list'
    END AS reason
  FROM current_bios)"""

REJECT_BAD_DOCUMENTS_SQL = f"""WITH {CLASSIFIED_DOCS_CTE}, {_BIO_CLASSIFIED}
SELECT 'game' AS source, path AS name, stored_at, reason FROM classified_docs WHERE reason IS NOT NULL
UNION ALL
SELECT 'bio', CAST(listing AS VARCHAR), stored_at, reason FROM classified_bios WHERE reason IS NOT NULL"""

_FIRST_LINES_CTE = (BUILT_LINES_CTE.replace("arg_max(body", "arg_min(body").replace("current_docs", "first_docs")
                    .replace("classified_docs", "first_classified").replace("kept_docs", "first_kept")
                    .replace("game_docs", "first_games").replace("exploded", "first_exploded").replace("built_lines", "first_lines"))
_LINE = ", ".join(f'"{c}"' for c in [*BOX_NAMES, "season"])

COMPARE_BOX_TABLES_SQL = f"""WITH {BUILT_LINES_CTE}, {_FIRST_LINES_CTE},
counted AS (
  SELECT {_LINE}, count(*) FILTER (WHERE NOT latest) AS a, count(*) FILTER (WHERE latest) AS b
  FROM (SELECT {_LINE}, false AS latest FROM first_lines UNION ALL SELECT {_LINE}, true FROM built_lines)
  WHERE season BETWEEN 1996 AND 2018 GROUP BY ALL)
SELECT season, sum(a)::BIGINT AS lines_before, sum(b)::BIGINT AS lines_after,
  sum(greatest(a - b, 0))::BIGINT AS only_before, sum(greatest(b - a, 0))::BIGINT AS only_after
FROM counted GROUP BY season"""

ALL_STAR_GAMES_SQL = f"""WITH {CLASSIFIED_DOCS_CTE}
SELECT path, CASE WHEN coalesce(json_extract_string(body, '$.TeamStats[0].TEAM_CITY') = 'Team', false)
                  THEN 'city' ELSE 'code' END AS rule
FROM classified_docs
WHERE (reason IS NULL OR reason = 'no_player_stats')
  AND (coalesce(json_extract_string(body, '$.TeamStats[0].TEAM_CITY') = 'Team', false)
       OR home IN ('WST', 'EST'))"""

GAMES_UNDER_SEVERAL_PATHS_SQL = """
WITH p AS (SELECT DISTINCT path FROM game_files WHERE path LIKE '%.json'),
g AS (SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)-', 1) AS game_id, path FROM p)
SELECT game_id, list_sort(list(path)) AS paths FROM g GROUP BY game_id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT path, stored_at,
             TRY_CAST(split_part(path, '/', 3) || '-' || split_part(path, '/', 4) || '-'
                      || split_part(path, '/', 5) AS DATE) AS game_day
           FROM game_files WHERE path LIKE '%.json')
SELECT path, game_day, stored_at,
  CAST(floor((epoch_us(stored_at) - epoch_us(CAST(game_day AS TIMESTAMP))) / 3600000000.0) AS BIGINT) AS lag_hours
FROM d WHERE epoch_us(stored_at) - epoch_us(CAST(game_day AS TIMESTAMP)) > 3 * 24 * 3600000000"""

SEASON_ROW_COUNTS_SQL = f"""WITH {BUILT_LINES_CTE}
SELECT season, count(*) AS lines, count(DISTINCT game_id) AS games,
  count(DISTINCT player_id) AS players, count(*) FILTER (WHERE min IS NULL) AS no_minutes
FROM built_lines GROUP BY season"""

IMPORT_BOX_LINES_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT * FROM typed_lines"""

BOX_HISTORY_SQL = f"""WITH {TYPED_LINES_CTE}, {BUILT_LINES_CTE}
SELECT season, game_id, player_id, pts FROM built_lines
UNION ALL SELECT season, game_id, player_id, pts FROM typed_lines"""

REBUILD_SEASONS_SQL = f"""WITH {TYPED_LINES_CTE}, {BUILT_LINES_CTE}
SELECT season, game_id, player_id, pts FROM built_lines WHERE season BETWEEN 1996 AND 2018
UNION ALL
SELECT season, game_id, player_id, pts FROM typed_lines WHERE season NOT BETWEEN 1996 AND 2018"""

EXPORT_BOX_CSV_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT player_id, player_name, game_id, pts, season FROM typed_lines"""

PUBLISH_DATASET_SQL = """
SELECT season, count(*) AS source_rows, count(*) AS target_rows FROM box_lines GROUP BY season"""

ARCHIVE_GAME_PAYLOADS_SQL = """
SELECT path AS key, arg_max(body, stored_at) AS payload, split_part(path, '/', 2) AS season
FROM game_files GROUP BY path"""
