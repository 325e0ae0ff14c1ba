"""Data-quality checks over the box lines and the documents they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import corrections, quality
from courtline.operators.box_lines import full_types
from courtline.plans.careers import typed_lines
from courtline.plans.games import built_lines
from courtline.sources.raw import read_table


def duplicate_player_lines(spark: SparkSession, root: str) -> DataFrame:
    """(game id, player id text) pairs found on several rows, and whether those rows are identical."""
    return quality.duplicate_player_lines(read_table(spark, root, "box_lines"))


def box_arithmetic_check(spark: SparkSession, root: str) -> DataFrame:
    """Archive and legacy lines whose figures contradict each other."""
    return quality.box_arithmetic_check(full_types(built_lines(spark, root).unionByName(typed_lines(spark, root))))


def document_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What each refetch of an archived game document changed."""
    return corrections.document_corrections(read_table(spark, root, "game_files"))


DUPLICATE_PLAYER_LINES_SQL = """
WITH exact AS (SELECT *, count(*) AS n FROM box_lines GROUP BY ALL)
SELECT game_id, player_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM exact GROUP BY game_id, player_id HAVING sum(n) > 1"""
