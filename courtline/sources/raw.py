"""The raw feed tables as delivered: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# scoreboard_days: one row per fetch of a day's schedule.
# game_files: one row per stored game document (archive key, write time, JSON text).
# box_lines: the legacy flat export, one text row per player per game.
# bio_docs: one row per stored player-bio listing.
RAW_TABLES = ("scoreboard_days", "game_files", "box_lines", "bio_docs")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of newly arriving Parquet files.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder with a file-name filter.
    """
    root = root.rstrip("/")
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    target = f"{root}/{name}.parquet"
    if _is_dir(spark, target):
        return reader.parquet(target)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
