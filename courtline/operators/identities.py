"""Player identities across the legacy lines, the archive and the bio listings.

The feed's player id is the identity: one id is one person in every source,
and two ids are two persons even when their names match (namesakes).  This
job gathers every spelling each id was listed under, reduces spellings to a
comparison key (blanks collapsed, accents folded, case and punctuation
dropped, generational suffixes removed), flags keys shared by several ids,
and attributes lines that lack a usable id to the single id carrying the same
key, when there is exactly one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from courtline.workspace import checkpoint_root

# Generational suffixes ignored when comparing names.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "v")

# Letters with a stroke, which Unicode does not take apart, and their plain forms.
UNDIVIDED = str.maketrans({"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L"})


@pandas_udf(T.StringType())
def fold_accents(names: pd.Series) -> pd.Series:
    """Remove combining accents after canonical decomposition (``Ćirson`` gives ``Cirson``)."""
    def fold(s):
        if s is None:
            return None
        parts = unicodedata.normalize("NFKD", s.translate(UNDIVIDED))
        return "".join(c for c in parts if not unicodedata.combining(c))
    return names.map(fold)


def name_key(name: Column) -> Column:
    """Comparison key of a spelling; null or blank names give null."""
    folded = F.lower(fold_accents(name))
    # Dots and apostrophes vanish (``J.R.`` is ``JR``), commas and hyphens part words.
    joined = F.regexp_replace(folded, r"[.'`\u2019]", "")
    words = F.trim(F.regexp_replace(F.regexp_replace(joined, r"[,\-]", " "), r"\s+", " "))
    suffix = r"( (" + "|".join(NAME_SUFFIXES) + r"))+$"
    key = F.trim(F.regexp_replace(words, suffix, ""))
    return F.when(key != "", key)


def spellings(lines: DataFrame, source: str) -> DataFrame:
    """(source, player_id, spelling, rows) from any table with player_id and player_name."""
    return (lines.groupBy("player_id", F.col("player_name").alias("spelling"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit(source)))


def resolve_identities(*sources: DataFrame) -> DataFrame:
    """One row per (source, player_id, spelling) with the person it belongs to.

    Output: person_id, player_id, spelling, name_key, canonical_name, source,
    rows, namesake (the key is shared by several ids) and resolved_by
    (``id``, ``name`` or null when the person cannot be told).
    """
    allrows = sources[0]
    for s in sources[1:]:
        allrows = allrows.unionByName(s)
    # Spellings are few (one row per source, id and spelling); materialise them once in
    # the shared checkpoint folder so the three uses below do not rerun the sources.
    checkpoint_root(allrows.sparkSession)
    keyed = allrows.withColumn("name_key", name_key(F.col("spelling"))).checkpoint()
    # Both tables below hold one row per distinct id or key, not per line.
    ids_per_key = (keyed.where(F.col("player_id").isNotNull() & F.col("name_key").isNotNull())
                   .groupBy("name_key").agg(F.countDistinct("player_id").alias("n_ids"),
                                            F.min("player_id").alias("only_id")))
    by_spelling = (keyed.where(F.col("player_id").isNotNull() & F.col("spelling").isNotNull())
                   .groupBy("player_id", F.trim("spelling").alias("canonical_name"))
                   .agg(F.sum("rows").alias("n")))
    best = Window.partitionBy("player_id").orderBy(F.desc("n"), F.asc("canonical_name"))
    canonical = (by_spelling.withColumn("r", F.row_number().over(best)).where(F.col("r") == 1)
                 .select("player_id", "canonical_name"))
    joined = keyed.join(ids_per_key, "name_key", "left")
    person = (F.when(F.col("player_id").isNotNull(), F.col("player_id"))
              .when(F.col("n_ids") == 1, F.col("only_id")))
    resolved_by = (F.when(F.col("player_id").isNotNull(), F.lit("id"))
                   .when(F.col("n_ids") == 1, F.lit("name")))
    out = joined.select(
        person.alias("person_id"), "player_id", "spelling", "name_key", "source", "rows",
        F.coalesce(F.col("n_ids") > 1, F.lit(False)).alias("namesake"),
        resolved_by.alias("resolved_by"))
    return (out.join(canonical.withColumnRenamed("player_id", "person_id"), "person_id", "left")
            .select("person_id", "player_id", "spelling", "name_key", "canonical_name", "source",
                    "rows", "namesake", "resolved_by"))
