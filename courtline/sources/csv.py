"""Headerless CSV in RFC 4180 form, one folder per season.

Fields holding a comma, quote or line break are quoted with quotes doubled,
so names such as ``Cy, Jr.`` survive; a null is an empty field.  Reading
applies the same lenient casts as the legacy import, so text written from a
typed table reads back to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.casts import lenient_decimal, lenient_int, null_if_empty
from courtline.operators.box_lines import type_box_lines
from courtline.sources.seasons import cluster_by_season
from courtline.schemas import BIO_COLUMNS, BIO_NAMES, BIO_TEXT, BOX_NAMES, BOX_TEXT

# Writer and reader settings for RFC 4180: quote and escape are both the double
# quote, blanks are kept, nulls are empty fields.  The line break is named, as a
# guess from the first one would go wrong where a quoted field holds another kind.
CSV_OPTIONS = {
    "header": "false",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _writer(df: DataFrame):
    return df.write.options(**CSV_OPTIONS).option("partitionOverwriteMode", "dynamic")


def write_box_csv(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the typed box table: 23 fields in export order, season as the folder.

    With ``overwrite`` only the seasons present in ``table`` are replaced.
    """
    out = cluster_by_season(table.select(*[F.col(c).cast("string") for c in BOX_NAMES], "season"), "game_id")
    _writer(out).mode(mode).partitionBy("season").csv(path)


def write_bio_csv(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the typed bio table: 24 fields with season last, also used as the folder.

    Rows within a season are ordered by player id, nulls last.
    """
    fields = [F.col(c).cast("string").alias(c) for c in BIO_NAMES]
    out = (table
           .select(*fields, F.col("season").cast("string").alias("season_field"), "season")
           .repartitionByRange("season", F.col("player_id").cast("int").asc_nulls_last())
           .sortWithinPartitions("season", F.col("player_id").cast("int").asc_nulls_last()))
    _writer(out).mode(mode).partitionBy("season").csv(path)


def read_box_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read box CSV season folders and cast them like the legacy import."""
    text = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(BOX_TEXT).csv(path))
    return type_box_lines(text)


def read_bio_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless bio CSV of 24 text fields (season last) into the typed bio table."""
    text = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("recursiveFileLookup", "true").schema(BIO_TEXT).csv(path))
    typed = []
    for name, _, kind in BIO_COLUMNS:
        if kind == "int":
            typed.append(lenient_int(name).alias(name))
        elif kind.startswith("decimal"):
            typed.append(lenient_decimal(name).alias(name))
        else:
            typed.append(null_if_empty(name).alias(name))
    return text.select(*typed, lenient_int("season").alias("season"))
