"""Small helpers of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtline.workspace import checkpoint_root, new_work_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh shared folder: compressed, and read by column."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
