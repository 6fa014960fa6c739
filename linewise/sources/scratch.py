"""Where jobs put intermediate and output folders.

The cluster names a shared folder in ``spark.checkpoint.dir``; run folders
go below it, a new one per run.  Only a local session without that setting
gets a temporary folder of its own, since a machine-local folder is useless
to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="linewise-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` (not yet created)."""
    return f"{scratch_root(spark)}/linewise-runs/{name}-{uuid.uuid4().hex[:12]}"
