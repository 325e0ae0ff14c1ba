"""Player identities resolved across the legacy lines, the archive and the bio listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.identities import resolve_identities, spellings
from courtline.plans.bios import current_bio_entries
from courtline.plans.careers import typed_lines
from courtline.plans.games import built_lines


def resolve_player_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every (source, id, spelling) with the person it belongs to and namesake flags."""
    return resolve_identities(
        spellings(typed_lines(spark, root), "box_lines"),
        spellings(built_lines(spark, root), "archive"),
        spellings(current_bio_entries(spark, root), "bios"),
    )
