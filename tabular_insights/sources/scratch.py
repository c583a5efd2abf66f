"""Where jobs put intermediate and derived data.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so
that checkpoints, stream progress and derived tables survive the loss of any
executor. A local session without that setting gets a fresh temporary folder,
which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for derived data: ``spark.checkpoint.dir``, or a temporary folder for a local session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tabular-insights-")
    sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    The input is persisted while the checkpoint is written: an eager
    checkpoint runs one job to materialise the data and writes the files from
    it, and without the cache the input would be computed twice."""
    scratch_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table under the scratch root and read back.

    Unlike a checkpoint, the result keeps no partitioning of its own, so a later
    join shuffles it as a plain table and adaptive execution can split hot keys."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
