"""The observation store and the forecast log as append-only Parquet tables.

A store is a set of Parquet folders read together: its base folder plus
the folders later runs appended.  Appends only ever add new folders, so an
existing row is never rewritten.  Like any file-based table without a
transaction log, it is safe for one writer at a time; the first-write-wins
check and the append are two steps, not an atomic one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.timefmt import to_text
from nimbus.sources.tables import SCHEMAS, read_paths
from nimbus.workspace import committed_folders, has_data, join


@dataclass
class AppendOnlyTable:
    """A table made of base locations and the folders appended under ``appends_dir``.

    Every committed folder there belongs to the table, whichever run, session
    or stream wrote it.
    """

    name: str
    base: list[str]
    appends_dir: str

    def paths(self, spark: SparkSession) -> list[str]:
        return [p for p in self.base if has_data(spark, p)] + committed_folders(spark, self.appends_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        paths = self.paths(spark)
        if not paths:
            return spark.createDataFrame([], SCHEMAS[self.name])
        return read_paths(spark, self.name, paths)

    def append(self, df: DataFrame, label: str) -> str:
        """Write ``df`` as a new folder of the table and return its location."""
        path = join(self.appends_dir, f"{label}-{uuid.uuid4().hex[:12]}")
        df.select(*SCHEMAS[self.name].fieldNames()).write.mode("errorifexists").parquet(path)
        return path


def create_tables(spark: SparkSession, location: str) -> None:
    """Create empty observation and prediction tables when absent."""
    for name in ("observations", "predictions"):
        path = join(location, f"{name}.parquet")
        if not has_data(spark, path):
            spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)


def store_keys(store: DataFrame) -> DataFrame:
    """Keys already stored; any stored row blocks its key, NULL value or not."""
    return store.select(spec.KEY, spec.TS).distinct()


def new_rows(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (station_id, ts) is absent from the store."""
    return batch.join(store_keys(store), [spec.KEY, spec.TS], "left_anti")


def observation_insert_ignore(batch: DataFrame, store: DataFrame) -> DataFrame:
    """The rows an idempotent insert adds: one per key absent from the store.

    ``batch`` holds at most one row per (station_id, ts).  Stored values are
    never changed, so running again on the store plus its output adds nothing.
    """
    return new_rows(batch.select(spec.KEY, spec.TS, spec.VALUE), store)


def next_ids(preds: DataFrame) -> tuple[int, int]:
    """The greatest prediction_id and batch_id of the log (0 when empty)."""
    row = preds.agg(F.max("prediction_id").alias("p"), F.max("batch_id").alias("b")).first()
    return int(row["p"] or 0), int(row["b"] or 0)


def assign_prediction_ids(
    batch: DataFrame, max_prediction_id: int, max_batch_id: int, issued_at: dt.datetime | Column, model_id: str, keys: Sequence[str] = (spec.KEY,)
) -> DataFrame:
    """Give new forecast batches, one for each value of ``keys``, rising ids, an issue time and a model id.

    Rows are range-partitioned and sorted by (keys, step), so
    ``monotonically_increasing_id`` rises in that order across partitions
    without gathering rows on one task.  Ids are unique and greater than
    every existing one, though not consecutive.  A batch_id is
    derived from the id of its first step.
    """
    ordered = batch.repartitionByRange(*keys, "step").sortWithinPartitions(*keys, "step")
    with_seq = ordered.withColumn("_seq", F.monotonically_increasing_id())
    first = F.min("_seq").over(Window.partitionBy(*keys))
    return with_seq.select(
        (F.col("_seq") + F.lit(max_prediction_id + 1)).alias("prediction_id"),
        (first + F.lit(max_batch_id + 1)).alias("batch_id"),
        spec.KEY,
        F.col("step").cast("int").alias("step"),
        (issued_at if isinstance(issued_at, Column) else F.lit(issued_at)).cast("timestamp_ntz").alias("issued_at"),
        "target_ts",
        F.col("prediction").cast("double").alias("prediction"),
        F.lit(model_id).alias("model_id"),
    )


def records_export(latest: DataFrame) -> DataFrame:
    """Each latest forecast as a JSON object with its times written as text."""
    obj = F.to_json(
        F.struct(
            F.col(spec.KEY).alias("station_id"),
            to_text(F.col("target_ts")).alias("target_ts"),
            F.col("prediction"),
            F.col("model_id"),
        ),
        {"ignoreNullFields": "false"},
    )
    return latest.select(spec.KEY, "target_ts", obj.alias("json"))


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write the ``json`` column as JSON lines text files."""
    df.select("json").write.mode("errorifexists").text(path)
    return path
