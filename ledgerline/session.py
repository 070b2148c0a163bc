"""Session-level helpers: where jobs may write, and reliable checkpointing.

On a cluster, every intermediate write must land on shared storage.  The
cluster names that storage in ``spark.checkpoint.dir``; jobs read it from the
session and never invent a machine-local folder.  Only a local-mode session
(tests, a laptop) without that setting gets a private folder under the system
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "ledgerline.work.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of this session.

    Uses the folder already set on the SparkContext or ``spark.checkpoint.dir``.
    A local-mode session with neither gets a fresh private folder; any other
    session without the setting is an error, because a local path would not be
    visible to executors on other machines.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) before running ledgerline jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for a job's written output.

    The root is ``ledgerline.work.dir`` when set, else the checkpoint folder,
    so on a cluster it is shared storage.  Each call returns a new sub-folder,
    so reruns never overwrite or append to an earlier run's tables.
    """
    root = _conf(spark, WORK_DIR_CONF) or checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")


def new_version_path(base: str) -> str:
    """A new, never-used version folder under ``base``; names sort by creation time."""
    return os.path.join(base.rstrip("/"), f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folders under ``root`` whose name starts with ``prefix`` and whose write
    has finished, sorted by name. A write that was stopped leaves no mark of
    success, so its files are never read."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(prefix)]
    return sorted(f.toString() for f in found if fs.exists(hadoop.Path(f, "_SUCCESS")))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a plan would otherwise recompute an expensive input more than
    once (for example: once to find quantile cut points, once to rank).  The
    checkpoint survives executor loss, unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
