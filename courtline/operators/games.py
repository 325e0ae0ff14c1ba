"""Game documents: decoding, rejects, the all-star rule and flattening to player lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.functions.casts import minutes_played, select_typed
from courtline.functions.paths import home_code, is_game_json, season_from_path
from courtline.functions.payloads import decode_game_document
from courtline.operators.versions import latest_versions
from courtline.schemas import BOX_COLUMNS, GAME_DOCUMENT

# Reasons a stored game document cannot be used, in order of precedence.
REJECT_REASONS = ("unparsable", "no_team_stats", "no_player_stats")

# Home codes the feed uses for the two all-star sides.
ALL_STAR_CODES = ("WST", "EST")


def current_game_documents(files: DataFrame, first: int | None = None, last: int | None = None,
                           seasons=None) -> DataFrame:
    """Latest version of each finished ``.json`` document, optionally within a season range
    or set; the season is read from the key, so the filter runs before any shuffle."""
    docs = files.select("path", "stored_at", "body").where(is_game_json("path"))
    season = season_from_path("path")
    if first is not None:
        docs = docs.where(season >= first)
    if last is not None:
        docs = docs.where(season <= last)
    if seasons is not None:
        docs = docs.where(season.isin(list(seasons)))
    return latest_versions(docs, "path")


def decode_games(docs: DataFrame, document: StructType = GAME_DOCUMENT) -> DataFrame:
    """Add the decoded document ``doc`` and the reject ``reason`` (null when usable)."""
    # Unpacking from an array keeps filters above this step, so each body is parsed once.
    decoded = docs.withColumn("doc", F.explode(F.array(decode_game_document("body", document))))
    d = F.col("doc")
    team_stats = d["TeamStats"]
    reason = (
        F.when(d.isNull(), F.lit("unparsable"))
        .when(team_stats.isNull() | (F.size(team_stats) == 0), F.lit("no_team_stats"))
        .when(d["PlayerStats"].isNull(), F.lit("no_player_stats"))
    )
    return decoded.withColumn("reason", reason)


def all_star_rule(home_first: bool = True) -> Column:
    """``city`` when the first team's city is exactly ``Team``, else ``code`` when
    the home code is an all-star side, else null."""
    first_city = F.get(F.col("doc")["TeamStats"], 0)["TEAM_CITY"]
    home = home_code("path", home_first)
    return (F.when(first_city.eqNullSafe("Team"), F.lit("city"))
            .when(home.isin(*ALL_STAR_CODES), F.lit("code")))


def classify_games(decoded: DataFrame, home_first: bool = True) -> DataFrame:
    """One flat row per document: path, stored_at, season, reason, all-star rule,
    home code and the PlayerStats list.  This is the only place the JSON is decoded."""
    return decoded.select(
        "path", "stored_at",
        season_from_path("path").alias("season"),
        "reason",
        all_star_rule(home_first).alias("all_star"),
        home_code("path", home_first).alias("home"),
        F.col("doc")["PlayerStats"].alias("players"),
    )


def game_rejects(classified: DataFrame) -> DataFrame:
    """(path, reason, season) for documents that cannot be used."""
    return classified.where(F.col("reason").isNotNull()).select("path", "reason", "season")


def _game() -> Column:
    """What a path says of its game; a path that names none stands for itself."""
    return F.coalesce(F.nullif(F.regexp_extract("path", r"([^/]*)-[^/]*$", 1), F.lit("")), F.col("path")).alias("game")


def older_documents(documents: DataFrame) -> DataFrame:
    """The paths of usable documents whose game was stored later under another path."""
    newest = documents.groupBy(_game()).agg(F.max(F.struct("stored_at", "path")).alias("v")).select("v.path")
    return documents.select("path").join(newest, "path", "left_anti")


def replaced_documents(lines: DataFrame) -> DataFrame:
    """The numbers of the documents in ``document_lines`` that do not speak for their game.

    The newest version of a path replaces the others, usable or not.  Of the usable
    ones left, the one written last speaks for the game.
    """
    documents = lines.where(F.coalesce("place", F.lit(0)) == 0).select("document", "path", "stored_at", "usable")
    current = documents.groupBy("path").agg(F.max(F.struct("stored_at", "document", "usable")).alias("v")).select("path", "v.*")
    newest = current.where("usable").groupBy(_game()).agg(F.max(F.struct("stored_at", "path", "document")).alias("v"))
    return documents.select("document").join(newest.select("v.document"), "document", "left_anti")


def one_document_per_game(classified: DataFrame) -> DataFrame:
    """Usable documents, and of a game stored under several paths only the one written last."""
    usable = classified.where(F.col("reason").isNull() & F.col("all_star").isNull())
    return usable.join(older_documents(usable), "path", "left_anti")


def all_star_games(classified: DataFrame) -> DataFrame:
    """Documents with non-empty TeamStats that the all-star rule drops, with the rule that fired."""
    readable = F.col("reason").isNull() | (F.col("reason") == "no_player_stats")
    return classified.where(readable & F.col("all_star").isNotNull()).select("path", F.col("all_star").alias("rule"))


def player_lines(classified: DataFrame) -> DataFrame:
    """Typed box-score rows from usable, non-all-star documents, one per PlayerStats entry.

    The all-star filter runs before the explode, so dropped games are never
    flattened.  A game stored under two paths gives its lines twice.
    """
    kept = classified.where(F.col("reason").isNull() & F.col("all_star").isNull())
    return _typed_players(kept.select("season", "home", F.explode("players").alias("p")))


def document_lines(classified: DataFrame) -> DataFrame:
    """The same rows with their ``place`` in their document, and the document's number, ``path`` and ``stored_at``.

    A document that is not ``usable`` or has no players has one row, whose place is null.
    """
    usable = F.col("reason").isNull() & F.col("all_star").isNull()
    documents = classified.select("path", "stored_at", "season", "home", usable.alias("usable"), F.when(usable, F.col("players")).alias("players"),
                                  F.monotonically_increasing_id().alias("document"))
    carried = ["document", "path", "stored_at", "usable"]
    return _typed_players(documents.select("season", "home", *carried, F.posexplode_outer("players").alias("place", "p")), *carried, "place")


def _typed_players(flat: DataFrame, *carried: str) -> DataFrame:
    p = F.col("p")
    cols = []
    for name, key, kind in BOX_COLUMNS:
        if name == "home_game":
            cols.append((name, kind, F.coalesce(p["TEAM_ABBREVIATION"] == F.col("home"), F.lit(False))))
        elif name == "min":
            cols.append((name, kind, minutes_played(p[key])))
        else:
            cols.append((name, kind, p[key]))
    return select_typed(flat, cols + [(c, "kept", F.col(c)) for c in ("season", *carried)], exponents=True)


def box_scores(files: DataFrame, first: int | None = None, last: int | None = None,
               home_first: bool = True) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) built from stored game documents for an inclusive season range."""
    classified = classify_games(decode_games(current_game_documents(files, first, last)), home_first)
    return player_lines(classified), game_rejects(classified)
