"""Shared work folders for jobs that write intermediate or published tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be visible to every executor.  Only a local-mode session without
that setting gets a private folder, created on first use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="courtline-")
    if spark.sparkContext.getCheckpointDir() is None:
        # DataFrame.checkpoint() needs the context's folder; use the same shared root.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{checkpoint_root(spark)}/courtline/{label}-{uuid.uuid4().hex[:12]}"
