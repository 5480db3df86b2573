"""Where jobs put the tables they write when the caller names no target.

The shared folder is the cluster's ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only in local mode.

    Spark's own ``checkpoint()`` uses the same folder, so it is registered with
    the context when only the setting names it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="bronzeline-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/bronzeline/{label}-{uuid.uuid4().hex[:12]}"
