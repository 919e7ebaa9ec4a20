"""An idempotent micro-batch sink: one output folder per epoch.

Each micro-batch overwrites the folder of its own epoch id, so a batch
replayed after a failure rewrites the same rows instead of adding them
again; the checkpoint records which epochs committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.workspace import has_data, join


def epoch_path(out_dir: str, epoch_id: int) -> str:
    return join(out_dir, f"epoch={epoch_id}")


def read_epochs(spark: SparkSession, out_dir: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All epoch folders written so far (only those before ``before`` when given)."""
    if not has_data(spark, out_dir):
        return None
    reader = spark.read.option("basePath", out_dir)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(out_dir)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df
