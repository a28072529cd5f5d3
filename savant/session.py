"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job relies on, applied only where the session leaves them unset.
#: Adaptive execution coalesces small shuffle partitions, turns joins whose measured
#: side is small into broadcasts, and splits skewed join partitions at run time.
#: Counts and ids are stored in a few bytes and take some 40 times that while they are summed,
#: sorted or collected, so a task gets at most 8 MB of shuffled rows instead of 64.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession, folder: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``folder`` if given, else the one named by ``spark.checkpoint.dir`` or by an earlier
    ``setCheckpointDir``.  On a cluster it must be a folder every executor can reach.
    Only a local session that names none gets a fresh temporary folder of its own.
    """
    context = spark.sparkContext
    root = folder or spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="savant-")
    if folder or not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the checkpoint root that no other run uses; writing makes it."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
