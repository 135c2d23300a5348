"""Where jobs keep intermediate and output tables.

Jobs that write snapshots, reports or cut a long lineage use the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so nothing a job reads is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # A remote session has no local SparkContext; the setting alone decides.
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach "
            "(for example on HDFS or object storage) before running jobs that write snapshots"
        )
    if _context_dir(spark) is None:
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            return root.rstrip("/")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/fleetspark/{label}-{uuid.uuid4().hex}"
