"""Forecast job: load the saved model, forecast every station, append to the forecast log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.timefmt import hours_after
from nimbus.operators.forecast import recursive_forecast, skipped_stations
from nimbus.operators.model import load_model
from nimbus.plans.training import model_paths
from nimbus.sources.store import AppendOnlyTable, assign_prediction_ids, next_ids


class NoStationToForecast(ValueError):
    """Raised when every station has too short a history to forecast."""


@dataclass
class ForecastResult:
    forecast: DataFrame
    appended: DataFrame
    skipped: DataFrame


def append_batch(spark: SparkSession, batch: DataFrame, log: AppendOnlyTable, issued_at: dt.datetime, model_id: str, label: str) -> DataFrame:
    """Append one forecast batch per station to the log, with new rising ids."""
    max_pred, max_batch = next_ids(log.read(spark))
    rows = assign_prediction_ids(batch, max_pred, max_batch, issued_at, model_id)
    path = log.append(rows, label)
    return spark.read.parquet(path)


def forecast_run(
    spark: SparkSession,
    obs: DataFrame,
    model_dir: str,
    log: AppendOnlyTable,
    run_path: str,
    model_id: str,
    issued_at: dt.datetime,
    horizon: int = spec.HORIZON,
) -> ForecastResult:
    """Forecast ``horizon`` steps for every station and append them under ``model_id``.

    The model is loaded from the main path, else the champion path, else the
    job fails.  Stations with fewer than 8 rows are skipped and reported; if
    none remains the job fails.  The forecast is written once and everything
    after reads it back, so the model runs a single time.
    """
    main, champion = model_paths(model_dir)
    model = load_model(spark, main, champion)
    skipped_stations(obs).write.mode("errorifexists").parquet(f"{run_path}/skipped")
    fc = recursive_forecast(obs, model, horizon=horizon)
    fc.write.mode("errorifexists").parquet(f"{run_path}/forecast")
    forecast = spark.read.parquet(f"{run_path}/forecast")
    if forecast.isEmpty():
        raise NoStationToForecast("no station has enough rows to forecast")
    appended = append_batch(spark, forecast, log, issued_at, model_id, label=f"batch-{issued_at:%Y%m%dT%H%M%S}")
    return ForecastResult(
        forecast=forecast.withColumn("model_id", F.lit(model_id)),
        appended=appended,
        skipped=spark.read.parquet(f"{run_path}/skipped"),
    )


def stand_in_batch(preds: DataFrame, horizon: int = spec.HORIZON) -> DataFrame:
    """A batch per station continuing its log: 24 steps after its last target, at its last value."""
    last = preds.groupBy(spec.KEY).agg(
        F.max("target_ts").alias("_last_target"), F.max_by("prediction", "prediction_id").alias("prediction")
    )
    return last.select(
        spec.KEY,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "_last_target",
        "prediction",
    ).select(spec.KEY, "step", hours_after(F.col("_last_target"), F.col("step") * spec.STEP_HOURS).alias("target_ts"), "prediction")
