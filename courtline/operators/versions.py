"""Reduce stored objects to their current version, as an object store keeps them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: str = "stored_at", count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in key and order are copies, so the tie needs no break.  The
    aggregate is partial on the map side, so many copies of one object collapse
    before the shuffle.  With ``count_as`` the number of distinct ``order``
    values per key is added in the same pass (a set bounded by the versions).
    """
    rest = [c for c in df.columns if c not in (key, order)]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_v")]
    if count_as:
        aggs.append(F.size(F.collect_set(order)).cast("bigint").alias(count_as))
    extra = [count_as] if count_as else []
    return df.groupBy(key).agg(*aggs).select(key, *[f"_v.{c}" for c in [order, *rest]], *extra)

