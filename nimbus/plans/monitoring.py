"""Serving and monitoring jobs: latest forecasts as JSON records; accuracy checks into the log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.operators.accuracy import live_accuracy
from nimbus.operators.predictions import _parse_bound, latest_predictions, observed_vs_predicted, prefix_condition
from nimbus.sources.store import AppendOnlyTable, records_export, write_json_lines
from nimbus.functions.timefmt import to_text


def serve_predictions(spark: SparkSession, preds: DataFrame, prefix: str | None, export_path: str) -> DataFrame:
    """The forecast endpoint: latest prediction per station and target, filtered by a date prefix.

    The result is written as JSON records and returned as rows.  The prefix
    filters a grouping key, so it is applied before choosing the latest row.
    """
    latest = latest_predictions(preds.where(prefix_condition(F.col("target_ts"), prefix)))
    latest.write.mode("errorifexists").parquet(f"{export_path}/rows")
    rows = spark.read.parquet(f"{export_path}/rows")
    write_json_lines(records_export(rows), f"{export_path}/records")
    return rows


def matched_records(pairs: DataFrame) -> DataFrame:
    """Matched rows as JSON objects with the time as text."""
    obj = F.to_json(F.struct(spec.KEY, to_text(F.col(spec.TS)).alias("ts"), "actual", "prediction"), {"ignoreNullFields": "false"})
    return pairs.select(obj.alias("json"))


@dataclass
class MonitoringResult:
    accuracy: DataFrame
    appended: DataFrame
    matched: DataFrame


def _bound_ts(text: str | None) -> dt.datetime | None:
    b = _parse_bound(text) if text else None
    return b[0] if b else None


def monitoring_run(
    spark: SparkSession,
    obs: DataFrame,
    preds: DataFrame,
    lo: str | None,
    hi: str | None,
    run_time: dt.datetime,
    model_id: str,
    accuracy_log: AppendOnlyTable,
    run_path: str,
) -> MonitoringResult:
    """Compare latest forecasts with observations over a period and log the accuracy per station.

    Matched rows are written once, exported as JSON records, and the metrics
    computed from that copy.  Stations without matched rows add nothing, so
    earlier values stay in force.  New eval ids exceed every logged one.
    """
    observed_vs_predicted(obs, preds, lo, hi).write.mode("errorifexists").parquet(f"{run_path}/matched")
    matched = spark.read.parquet(f"{run_path}/matched")
    write_json_lines(matched_records(matched), f"{run_path}/records")
    acc = live_accuracy(matched).select(
        spec.KEY, F.lit(run_time).cast("timestamp_ntz").alias("evaluated_at"), "n", "mae", "rmse", F.lit(model_id).alias("model_id")
    )
    max_id = accuracy_log.read(spark).agg(F.max("eval_id")).first()[0] or 0
    ordered = acc.repartitionByRange(spec.KEY).sortWithinPartitions(spec.KEY)
    rows = ordered.withColumn("eval_id", F.monotonically_increasing_id() + F.lit(int(max_id) + 1)).select(
        F.col("eval_id").cast("bigint"),
        spec.KEY,
        "evaluated_at",
        F.lit(_bound_ts(lo)).cast("timestamp_ntz").alias("period_start"),
        F.lit(_bound_ts(hi)).cast("timestamp_ntz").alias("period_end"),
        "n",
        "mae",
        "rmse",
        "model_id",
    )
    path = accuracy_log.append(rows, f"check-{run_time:%Y%m%dT%H%M%S}")
    appended = spark.read.parquet(path)
    return MonitoringResult(
        accuracy=appended.select(spec.KEY, "evaluated_at", "n", "mae", "rmse", "model_id"), appended=appended, matched=matched
    )
