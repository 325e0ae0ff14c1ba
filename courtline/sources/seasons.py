"""Season-partitioned Parquet tables (``<root>/season=<year>/``).

Writes never touch seasons outside the ones being written.  ``replace``
swaps exactly the named seasons: seasons with new rows get them, and named
seasons without rows are emptied rather than left stale.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.workspace import new_work_dir


def read_seasons(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Read a season-partitioned table; a season list prunes partitions at planning time."""
    df = spark.read.parquet(path)
    if seasons is not None:
        df = df.where(F.col("season").isin(list(seasons)))
    return df


def read_legacy_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Read a table stored as bare ``<root>/<year>/part-*`` folders, adding ``season`` from the path."""
    df = spark.read.option("recursiveFileLookup", "true").parquet(root)
    year = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4})/[^/]*$", 1)
    return df.withColumn("season", F.when(year != "", year.cast("int")))


def cluster_by_season(df: DataFrame, *keys: str) -> DataFrame:
    """Group rows by season before a season-partitioned write, then order them by ``keys``.

    The rebalance hint lets adaptive execution split a season that is too big
    for one task and merge small ones, so each season becomes a few large files
    instead of one small file per input task.
    """
    out = df.hint("rebalance", "season")
    return out.sortWithinPartitions("season", *[F.col(k).asc_nulls_last() for k in keys]) if keys else out


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _season_exists(spark: SparkSession, path: str, season: int) -> bool:
    return has_data(spark, f"{path}/season={season}")


def _write_empty(df: DataFrame, path: str, season: int) -> None:
    """Leave ``season`` without rows, but with the columns of ``df``."""
    df.select(*[c for c in df.columns if c != "season"]).limit(0).write.mode("overwrite").parquet(f"{path}/season={season}")


def write_seasons(
    df: DataFrame,
    path: str,
    mode: str = "error",
    seasons: Iterable[int] | None = None,
    present: Iterable[int] | None = None,
    cluster: Iterable[str] | None = None,
    staging: str | None = None,
    in_order: bool = False,
) -> list[int]:
    """Write ``df`` partitioned by season and return the seasons that received rows.

    mode ``error``: refuse if any season being written already exists, then add it.
    mode ``append``: add rows to whatever is there.
    mode ``replace``: replace the seasons in ``df`` and in ``seasons``; every other
    season stays untouched.  Named seasons that get no rows are emptied.
    Rows without a season have a folder of their own and are replaced by newer such rows.
    ``cluster`` names keys to order rows by within a season before writing.
    With ``in_order`` that order also holds from one file of a season to the next.
    ``staging`` names the folder for the staged rows (default: a fresh work folder).

    Unless the caller already knows which seasons hold rows (``present``), or nothing is
    stored at ``path`` yet, the rows are first written once to a staging table in the
    shared work folder, so the plan runs once and a lost executor only reruns its own tasks.
    """
    spark = df.sparkSession
    if mode not in ("error", "append", "replace"):
        raise ValueError(f"unknown mode {mode!r}")
    if present is None and staging is None and not in_order and not has_data(spark, path):
        # There are no seasons to clash with or to empty.
        data = df if cluster is None else cluster_by_season(df, *cluster)
        data.write.mode("append").partitionBy("season").parquet(path)
        found = [r[0] for r in spark.read.schema(df.schema).parquet(path).select("season").distinct().collect()]
        if mode == "replace" and not found:
            _write_empty(df, path, min(seasons or [0], default=0))
        return sorted(s for s in found if s is not None)
    if present is None:
        staging = staging or new_work_dir(spark, "stage")
        df.write.mode("overwrite").partitionBy("season").parquet(staging)
        staged = spark.read.schema(df.schema).parquet(staging)
        present = [r[0] for r in staged.select("season").distinct().collect()]
        data = staged.select(*df.columns)
    else:
        present = list(present)
        data = df
    written = sorted({s for s in present if s is not None})
    if cluster is not None:
        order = ["season", *[F.col(k).asc_nulls_last() for k in cluster]]
        data = (data.repartitionByRange(*order).sortWithinPartitions(*order) if in_order
                else cluster_by_season(data, *cluster))
    if mode == "error":
        clash = [s for s in written if _season_exists(spark, path, s)]
        if clash:
            raise FileExistsError(f"seasons already written under {path}: {clash}")
        data.write.mode("append").partitionBy("season").parquet(path)
    elif mode == "append":
        data.write.mode("append").partitionBy("season").parquet(path)
    elif mode == "replace":
        if present:
            (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("season").parquet(path))
        without_rows = sorted(set(seasons or []) - set(written))
        stale = [s for s in without_rows if _season_exists(spark, path, s)]
        # One empty season keeps a table without any rows readable.
        for season in stale or ([] if present or has_data(spark, path) else without_rows[:1] or [0]):
            _write_empty(df, path, season)
    return written
