"""Session settings and storage locations shared by every job.

All jobs bucket and format times in UTC, so the session zone is pinned to UTC
before any time expression is built.  Scratch output (stored views and their
upserts, stream checkpoints, topic folders) lives under the folder the cluster
names in ``spark.checkpoint.dir``; on a cluster that is a shared file system,
never a folder local to one machine (see :func:`shared_dir` for local mode).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job may change at runtime.  Adaptive execution re-plans joins and
# coalesces shuffle partitions from measured sizes and splits skewed partitions.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: jobs never fall back to a folder
    local to one machine.  In local mode, where the only machine's folders
    are shared by definition, an unset value gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="mentionflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/mentionflow/{name}-{uuid.uuid4().hex[:12]}"
