"""Typing of the legacy flat export into the box-score table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.casts import lenient_boolean, lenient_int, null_if_empty, select_typed
from courtline.schemas import BOX_COLUMNS


# Columns kept as text in the typed table by default; full typing reads them as integers.
TEXT_COUNTS = ("min", "fga", "team_id", "plus_minus")


def full_types(table: DataFrame) -> DataFrame:
    """Cast the four text count columns of a typed box table with the lenient integer rule."""
    # As one array they do not make the projection that typed the other columns too large for the JIT compiler.
    counts = F.transform(F.array(*[F.col(c).cast("string") for c in TEXT_COUNTS]), lenient_int)
    return table.select("*", counts.alias("_counts")).select(
        *[F.get("_counts", F.lit(TEXT_COUNTS.index(c))).alias(c) if c in TEXT_COUNTS else F.col(c) for c in table.columns])


def type_box_lines(text: DataFrame) -> DataFrame:
    """Cast 23 text fields (plus season) to the typed box-score table.

    Counts use the lenient integer rule, ``home_game`` reads ``true``/``false`` in
    any case, and the text columns keep their value with empty text as null.
    A missing ``season`` column is read as null.
    """
    cols = []
    for name, _, kind in BOX_COLUMNS:
        if kind == "int":
            cols.append((name, "int", F.col(name)))
        elif kind == "boolean":
            cols.append((name, kind, lenient_boolean(name)))
        else:
            cols.append((name, kind, null_if_empty(name)))
    season = F.col("season").cast("int") if "season" in text.columns else F.lit(None).cast("int")
    return select_typed(text, cols + [("season", "int-kept", season)])
