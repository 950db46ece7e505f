"""Where jobs keep the tables they write and their streaming checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; every executor
and a restarted driver can reach it. Only a local session without that setting gets a
private temporary folder, created once and then recorded as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job over one input, so that a rerun finds its earlier work."""
    digest = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{digest}"
