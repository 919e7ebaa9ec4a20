"""Continuous ingest of landed API responses, exactly once across restarts.

Each micro-batch is merged (the lowest response id supplies a new key),
checked against the store as it stood before this epoch, and written to the
epoch's own folder together with its quarantined responses.  A replayed
epoch sees the same store and rewrites the same folder, so no key is added
twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus import spec
from nimbus.plans.ingest import added_rows
from nimbus.sources.responses import ingest_errors
from nimbus.sources.tables import API_RESPONSES, OBSERVATIONS
from nimbus.streaming.sink import epoch_path, read_epochs
from nimbus.streaming.source import parquet_stream
from nimbus.workspace import join


def response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, API_RESPONSES, max_files_per_trigger)


def run_ingest_stream(spark: SparkSession, source: str, store_paths: list[str], out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every available response and return all rows added by the stream so far."""
    added_dir = join(out_dir, "added")
    errors_dir = join(out_dir, "errors")

    def process(batch: DataFrame, epoch_id: int) -> None:
        base = spark.read.schema(OBSERVATIONS).parquet(*store_paths).select(spec.KEY, spec.TS, spec.VALUE) if store_paths else None
        earlier = read_epochs(spark, added_dir, before=epoch_id)
        store = base
        if earlier is not None:
            prior = earlier.select(spec.KEY, spec.TS, spec.VALUE)
            store = prior if store is None else store.unionByName(prior)
        if store is None:
            store = spark.createDataFrame([], OBSERVATIONS)
        added_rows(batch, store, order="arrival").write.mode("overwrite").parquet(epoch_path(added_dir, epoch_id))
        ingest_errors(batch).write.mode("overwrite").parquet(epoch_path(errors_dir, epoch_id))

    q = (
        response_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = read_epochs(spark, added_dir)
    if out is None:
        return spark.createDataFrame([], "station_id string, ts timestamp_ntz, value double, response_id bigint")
    return out.select(spec.KEY, spec.TS, spec.VALUE, "response_id")
