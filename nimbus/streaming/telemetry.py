"""Request telemetry as Structured Streaming jobs over the request log.

The log is read as a file stream.  Each micro-batch lands its requests by day,
drops those that an earlier batch has landed (re-sent lines are identical
copies), and writes the counts of the new ones alone.  Counts add up, so a
request counts however late it arrives and no earlier result is computed again.
Every 16 folders of counts are merged into one, and 16 of those into the next,
so a log of n batches is read from about 16 * log16(n) folders.  A replayed batch
rewrites its own folders, and no streaming state grows with the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.operators import telemetry
from nimbus.sources.tables import REQUESTS
from nimbus.streaming.sink import epoch_path
from nimbus.streaming.source import parquet_stream
from nimbus.workspace import committed_folders, join

REQUEST = ["endpoint", "ts", "request_id"]
FANOUT = 16


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, REQUESTS, max_files_per_trigger)


def covering_folders(batches: int) -> list[str]:
    """The fewest folders of counts that hold the first ``batches`` batches, each once."""
    level = 0
    while FANOUT ** (level + 1) <= batches:
        level += 1
    names, start = [], 0
    for lv in range(level, -1, -1):
        size = FANOUT**lv
        while start + size <= batches:
            names.append(f"level-{lv}-{start // size}")
            start += size
    return names


def _land(spark: SparkSession, batch: DataFrame, landed: str, epoch_id: int) -> DataFrame:
    """Land the requests of a batch by UTC day; returns those that no earlier batch holds."""
    day = F.coalesce(F.floor(F.unix_seconds("ts") / 86400), F.lit(-1)).cast("int")
    unique = batch.groupBy(*REQUEST).agg(F.max("status").alias("status"), F.max("latency_s").alias("latency_s"))
    # The hint gathers each day in few files, and splits a day that holds most rows.
    unique.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(epoch_path(landed, epoch_id))
    if epoch_id == 0:
        return spark.read.parquet(epoch_path(landed, epoch_id))
    everything = spark.read.option("basePath", landed).parquet(landed)
    own, earlier = everything.where(F.col("epoch") == epoch_id), everything.where(F.col("epoch") < epoch_id)
    earlier = earlier.join(own.select("day").distinct(), "day", "left_semi").select(*[F.col(c).alias(f"_{c}") for c in REQUEST])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REQUEST]
    return own.join(earlier, same, "left_anti")


def _run_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None,
                count: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Process everything available; returns the counts of all batches so far.

    ``count`` turns requests into counts, and ``merge`` adds up counts of the same key.
    """
    landed, counts = join(out_dir, "landed"), join(out_dir, "counts")

    def process(batch: DataFrame, epoch_id: int) -> None:
        count(_land(spark, batch, landed, epoch_id)).write.mode("overwrite").parquet(join(counts, f"level-0-{epoch_id}"))
        level, done = 1, epoch_id + 1
        while done % FANOUT**level == 0:
            number = done // FANOUT**level - 1
            parts = [join(counts, f"level-{level - 1}-{number * FANOUT + i}") for i in range(FANOUT)]
            merge(spark.read.parquet(*parts)).write.mode("overwrite").parquet(join(counts, f"level-{level}-{number}"))
            level += 1

    request_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start().awaitTermination()
    batches = sum("/level-0-" in folder for folder in committed_folders(spark, counts))
    if not batches:
        return merge(count(spark.createDataFrame([], REQUESTS)))
    return merge(spark.read.parquet(*[join(counts, name) for name in covering_folders(batches)]))


def endpoint_counters(requests: DataFrame) -> DataFrame:
    """Per endpoint: requests, errors and the latency histogram."""
    return requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(telemetry.is_error()).alias("errors"), *telemetry.histogram_aggs()
    )


def merged_counters(counters: DataFrame) -> DataFrame:
    buckets = F.array(*[F.sum(F.get("bucket_counts", F.lit(i))) for i in range(len(spec.LATENCY_BOUNDS))])
    total = lambda name: F.sum(name).alias(name)
    return counters.groupBy("endpoint").agg(
        total("requests"), total("errors"), buckets.alias("bucket_counts"), total("latency_sum"), total("latency_count")
    )


def slot_counters(requests: DataFrame) -> DataFrame:
    return telemetry.slot_counts(requests.withColumn("slot", telemetry.slot_start(F.col("ts"), spec.RATE_SLIDE_SECONDS)))


def merged_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("endpoint", "slot").agg(*[F.sum(c).alias(c) for c in slots.columns if c not in ("endpoint", "slot")])


def run_telemetry_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return each endpoint's current counters."""
    return _run_counts(spark, source, out_dir, checkpoint, max_files_per_trigger, endpoint_counters, merged_counters)


def run_request_rates_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the rates and latency quantiles of each sliding window."""
    slots = _run_counts(spark, source, out_dir, checkpoint, max_files_per_trigger, slot_counters, merged_slots)
    return telemetry.window_rates(telemetry.window_aggregates(slots))
