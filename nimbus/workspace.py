"""Where jobs write the tables, models and checkpoints they produce.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
jobs read it from the session.  Only a local session without the setting
gets a fresh local folder (its tasks all share one machine); a cluster
session without it is an error, since a machine-local folder would not
be reachable by every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a local one when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="nimbus-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``file:`` or ``hdfs:``."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed_folders(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """The folders directly under ``path`` that hold ``marker``, the sign of a committed write, in name order."""
    if not exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
    return [join(path, n) for n in names if exists(spark, join(path, n, marker))]


def durable_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, which later sessions see too."""
    return shared_dir(spark).rstrip("/").rpartition("/")[0]


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Spark write (a _SUCCESS marker or parts)."""
    if not exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.listStatus(hpath)) > 0
