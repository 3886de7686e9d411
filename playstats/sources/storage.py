"""Where jobs write their tables.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster names shared storage that survives the loss of an
executor.  A local session that names no folder gets a fresh temporary one; on
a cluster the setting is required, since executors do not see each other's
disks.  Every run gets its own sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a local session may do without the setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="playstats-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path, not yet existing, for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once and read back, so that later steps neither compute it again nor lose it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
