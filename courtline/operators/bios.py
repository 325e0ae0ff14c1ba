"""Player-bio listings: decoding, rejects, flattening and the per-season merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.casts import lenient_decimal, select_typed
from courtline.functions.payloads import decode_bio_document
from courtline.operators.versions import latest_versions
from courtline.schemas import BIO_COLUMNS, BIO_NAMES

BIO_LIST = "LeagueDashPlayerBioStats"


def decode_bios(listings: DataFrame) -> DataFrame:
    """Add the decoded ``doc`` and the reject ``reason`` (null when usable)."""
    # Unpacking from an array keeps filters above this step, so each body is parsed once.
    decoded = listings.withColumn("doc", F.explode(F.array(decode_bio_document("body"))))
    d = F.col("doc")
    reason = (F.when(d.isNull(), F.lit("unparsable"))
              .when(d[BIO_LIST].isNull(), F.lit("no_bio_list")))
    return decoded.withColumn("reason", reason)


def current_listings(docs: DataFrame) -> DataFrame:
    """Latest stored copy of each listing."""
    return latest_versions(docs.select("listing", "season", "stored_at", "body"), "listing")


def bio_entries(decoded: DataFrame) -> DataFrame:
    """Typed bio rows of usable listings, one per list entry, keeping list position.

    Besides the 23 table columns and ``season`` the rows carry ``listing``,
    ``stored_at`` and ``pos`` so that merges can tell versions apart.
    """
    flat = decoded.where(F.col("reason").isNull()).select(
        "listing", "season", "stored_at",
        F.posexplode(F.col("doc")[BIO_LIST]).alias("pos", "e"),
    )
    e = F.col("e")
    cols = []
    for name, key, kind in BIO_COLUMNS:
        if kind.startswith("decimal"):
            cols.append((name, kind, lenient_decimal(e[key])))
        else:
            cols.append((name, kind, e[key]))
    keep = [(c, "kept", F.col(c)) for c in ("season", "listing", "stored_at", "pos")]
    return select_typed(flat, cols + keep, exponents=True)


def bio_table(entries: DataFrame) -> DataFrame:
    """The 24 bio-table columns in table order."""
    return entries.select(*BIO_NAMES, "season")


def drop_nameless(entries: DataFrame) -> DataFrame:
    """Remove entries whose name is null or exactly empty; blank names stay."""
    name = F.col("player_name")
    return entries.where(name.isNotNull() & (name != ""))


def merge_player_seasons(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """One row per (player_id, season): the newest version wins.

    Versions order by stored_at, then listing, then list position, so a player
    listed twice in one body keeps the later entry.  Rows without a player id
    are left out.  Merging the same rows again changes nothing.
    """
    rows = updates if current is None else current.unionByName(updates)
    rows = rows.where(F.col("player_id").isNotNull())
    rest = [c for c in rows.columns if c not in ("player_id", "season", "stored_at", "listing", "pos")]
    newest = F.max(F.struct("stored_at", "listing", "pos", *rest)).alias("_v")
    return (rows.groupBy("player_id", "season").agg(newest)
            .select("player_id", "season", "_v.stored_at", "_v.listing", "_v.pos",
                    *[f"_v.{c}" for c in rest]))


def beside_totals(listed: DataFrame, totals: DataFrame) -> DataFrame:
    """All rows of both tables by (player_id, season); the columns of ``totals`` are prefixed with ``box_``."""
    keys = ["player_id", "season"]
    figures = [c for c in totals.columns if c not in keys]
    box = totals.select(*keys, F.lit(True).alias("in_box"), *[F.col(c).alias(f"box_{c}") for c in figures])
    both = listed.withColumn("in_bio", F.lit(True)).join(box, keys, "full")
    return both.select(*keys, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_bio", "in_box")],
                       *[c for c in BIO_NAMES if c not in keys], *[f"box_{c}" for c in figures])
