"""Differences between successive versions of a stored game document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.casts import select_typed
from courtline.functions.paths import is_game_json
from courtline.operators.games import decode_games
from courtline.schemas import BOX_COLUMNS

# Every count that both versions of a line are compared by, with its key in the document.
COMPARED = [(name, key) for name, key, kind in BOX_COLUMNS if name == "fga" or kind == "int" and name != "player_id"]


def document_corrections(files: DataFrame) -> DataFrame:
    """One row per path, later version, player and stat whose value changed.

    Only usable versions of finished documents count, each compared with the
    one stored before.  A player missing from a version has nulls there; of
    two entries of one player the later counts; entries without a player id
    are left out.
    """
    finished = files.where(is_game_json("path"))
    refetched = (finished.groupBy("path").agg(F.min("stored_at").alias("a"), F.max("stored_at").alias("b"))
                 .where("a < b").select("path"))
    versions = finished.join(refetched, "path", "left_semi").select("path", "stored_at", "body")
    usable = (decode_games(versions.dropDuplicates(["path", "stored_at"])).where(F.col("reason").isNull())
              .select("path", "stored_at", F.col("doc.PlayerStats").alias("players")))
    in_turn = Window.partitionBy("path").orderBy("stored_at")
    # Each version is the new side of one comparison and the old side of the next.
    sides = F.array(F.struct(F.col("stored_at").alias("at"), F.lag("stored_at").over(in_turn).alias("before"),
                             F.lit(True).alias("new")),
                    F.struct(F.lead("stored_at").over(in_turn).alias("at"), F.col("stored_at").alias("before"),
                             F.lit(False).alias("new")))
    entries = (usable.withColumn("sides", sides)
               .select("path", "sides", F.posexplode("players").alias("pos", "p")))
    kept = [(c, "kept", F.col(c)) for c in ("path", "sides", "pos")]
    counts = [(name, "int", F.col("p")[key]) for name, key in [("player_id", "PLAYER_ID"), *COMPARED]]
    values = F.struct("pos", *[name for name, _ in COMPARED])
    compared = (select_typed(entries, kept + counts, exponents=True).where(F.col("player_id").isNotNull())
                .select("path", "player_id", values.alias("values"), F.inline("sides"))
                .where("at is not null and before is not null")
                .groupBy("path", "at", "before", "player_id")
                .agg(F.max(F.when(F.col("new"), F.col("values"))).alias("later"),
                     F.max(F.when(~F.col("new"), F.col("values"))).alias("earlier")))
    changes = F.array(*[F.struct(F.lit(name).alias("stat"), F.col("earlier")[name].alias("old_value"),
                                 F.col("later")[name].alias("new_value")) for name, _ in COMPARED])
    return (compared.select("path", F.col("at").alias("stored_at"), F.col("before").alias("previous_stored_at"),
                            "player_id", F.inline(changes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
