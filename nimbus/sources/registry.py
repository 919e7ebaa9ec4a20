"""Saved models: numbered versions, and a pointer to the one in use.

A version is never changed after it was saved.  The pointer is a small file
that is replaced by a rename, so readers see the old model or the new one,
whole in either case.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from nimbus.workspace import committed_folders, exists, join

POINTER = "current"


def add_version(spark: SparkSession, root: str, model: PipelineModel) -> str:
    """Save ``model`` as the next version under ``root``; it is not in use yet."""
    versions = join(root, "versions")
    taken = [int(p.rpartition("/")[2].split("-")[0]) for p in committed_folders(spark, versions, marker="metadata")]
    path = join(versions, f"{max(taken, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}")
    model.write().save(path)
    return path


def promote(spark: SparkSession, root: str, version: str) -> None:
    """Point ``root`` to a saved version, in a single step."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pointer, draft = (jvm.org.apache.hadoop.fs.Path(join(root, name)) for name in (POINTER, f"{POINTER}-{uuid.uuid4().hex}"))
    out = pointer.getFileSystem(conf).create(draft, False)
    out.writeBytes(version.rpartition("/")[2])
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    replacing = spark.sparkContext._gateway.new_array(rename, 1)
    replacing[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(pointer.getFileSystem(conf).makeQualified(pointer).toUri(), conf)
    context.rename(context.makeQualified(draft), context.makeQualified(pointer), replacing)


def in_use(spark: SparkSession, root: str) -> str | None:
    """The version that ``root`` points to, if any."""
    pointer = join(root, POINTER)
    return join(root, "versions", spark.read.text(pointer).first()[0]) if exists(spark, pointer) else None
