"""Every job of the library as a function of (spark, base_dir).

``base_dir`` holds the stored tables as ``<name>.parquet``.  Each function
reads what it needs with explicit schemas and returns a lazy DataFrame.
Jobs that write (ingest, forecast, monitoring, training) treat the tables
in ``base_dir`` as the read-only base of the store and write what they add
to a new run folder under the session's shared checkpoint folder, so the
same call never sees its own output and a rerun starts clean.

Period and prefix parameters default to the span the forecast log covers:
predictions target late May to early July 2025 and the store ends in late
May, so the default period is May and June 2025.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.operators import accuracy as acc
from nimbus.operators import features as feat
from nimbus.operators import drift, gaps, gauges, intervals, outages, predictions, series, telemetry
from nimbus.operators.forecast import mean_of_last_two, recursive_forecast as _recursive_forecast
from nimbus.operators.model import feature_importances, load_model, score_holdout as _score_holdout, tree_summary
from nimbus.plans import ingest as ingest_plan
from nimbus.plans import training_data as td
from nimbus.plans.backtest import horizon_backtest as _horizon_backtest
from nimbus.plans.champion import champion_selection as _champion_selection
from nimbus.plans.forecasting import append_batch, forecast_run as _forecast_run, stand_in_batch
from nimbus.plans.monitoring import monitoring_run as _monitoring_run, serve_predictions as _serve_predictions
from nimbus.plans.replay import daily_replay as _daily_replay
from nimbus.plans.revision import archive_revision as _archive_revision
from nimbus.plans.training import model_paths, training_run as _training_run
from nimbus.sources import history_csv, responses
from nimbus.sources.store import AppendOnlyTable, observation_insert_ignore as _insert_ignore, records_export as _records_export, write_json_lines
from nimbus.sources.tables import read_table, table_path
from nimbus.streaming.ingest import run_ingest_stream
from nimbus.streaming.telemetry import run_request_rates_stream, run_telemetry_stream
from nimbus.workspace import durable_dir, join, run_dir

PERIOD_LO = "2025-05-01"
PERIOD_HI = "2025-06-30"
PREFIX = "2025-06"
RUN_DAY = dt.date(2025, 6, 30)
RUN_TIME = dt.datetime(2025, 6, 30, 6, 0)
ACTIVE_MODEL = "gbt_v8"
FORECAST_MODEL_ID = "gbt_spark"
HISTORY_DAYS = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))
OUTAGE_PERIOD = (dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1))


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


def _pairs(spark, base_dir, lo=None, hi=None) -> DataFrame:
    return predictions.observed_vs_predicted(_t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"), lo, hi)


# Sources and the store.

def csv_history_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_csv.csv_history_scan(_t(spark, base_dir, "history_lines"))


def history_header_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_csv.header_report(_t(spark, base_dir, "history_lines"))


def timestamp_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_csv.timestamp_text(csv_history_scan(spark, base_dir))


def observation_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.observation_scan(_t(spark, base_dir, "observations"))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.drop_incomplete(_t(spark, base_dir, "observations"))


def payload_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.payload_to_rows(_t(spark, base_dir, "api_responses")).drop("requested_at")


def ingest_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.ingest_errors(_t(spark, base_dir, "api_responses"))


def archive_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.archive_request_plan(_t(spark, base_dir, "stations"), RUN_DAY)


def recent_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.recent_request_plan(_t(spark, base_dir, "stations"))


def merge_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_plan.merge_sources(_t(spark, base_dir, "api_responses"))


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_plan.ingest_counts(_t(spark, base_dir, "api_responses"))


def _store(spark, base_dir, name, run) -> AppendOnlyTable:
    return AppendOnlyTable(name=name, base=[table_path(base_dir, name)], appends_dir=join(run, f"{name}_appended"))


def ingest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "ingest")
    store = _store(spark, base_dir, "observations", run)
    return ingest_plan.ingest_run(spark, _t(spark, base_dir, "api_responses"), store, join(run, "result")).added


def ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "ingest-stream")
    return run_ingest_stream(
        spark, table_path(base_dir, "api_responses"), [table_path(base_dir, "observations")], join(run, "out"), join(run, "checkpoint")
    )


def archive_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "revision")
    return _archive_revision(spark, _t(spark, base_dir, "api_responses"), _t(spark, base_dir, "observations"), join(run, "corrections"), run)


def gap_backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return gaps.gap_backfill_plan(_t(spark, base_dir, "observations"), _t(spark, base_dir, "stations"))


def observation_insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add history buckets to the store: the rows the insert adds, appended to a run copy of the store."""
    run = run_dir(spark, "insert-ignore")
    store = _store(spark, base_dir, "observations", run)
    batch = td.history_buckets(_t(spark, base_dir, "history_lines"))
    added = _insert_ignore(batch, store.read(spark))
    path = store.append(added, "history")
    return spark.read.parquet(path)


def prediction_append(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "prediction-append")
    log = _store(spark, base_dir, "predictions", run)
    batch = stand_in_batch(log.read(spark))
    return append_batch(spark, batch, log, RUN_TIME, FORECAST_MODEL_ID, "stand-in")


def records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "records")
    latest = predictions.latest_predictions(_t(spark, base_dir, "predictions"))
    latest.write.parquet(join(run, "latest"))
    out = _records_export(spark.read.parquet(join(run, "latest")))
    write_json_lines(out, join(run, "records"))
    return out


# Series and features.

def resample_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return td.history_buckets(_t(spark, base_dir, "history_lines"))


def rows_after_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.rows_after_history(_t(spark, base_dir, "observations"), resample_mean(spark, base_dir))


def extend_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return td.training_series(_t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"))


def chronological_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.chronological_order(_t(spark, base_dir, "observations"))


def recent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.recent_history(_t(spark, base_dir, "observations"))


def time_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.time_offsets(_t(spark, base_dir, "observations"))


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.lag_features(_t(spark, base_dir, "observations"))


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.rolling_mean(_t(spark, base_dir, "observations"))


def rolling_std(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.rolling_std(_t(spark, base_dir, "observations"))


def trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.trend(_t(spark, base_dir, "observations"))


def hour_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.hour_cycle(_t(spark, base_dir, "observations"))


def year_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.year_cycle(_t(spark, base_dir, "observations"))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return td.training_features(_t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"))


def feature_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_projection(feature_table(spark, base_dir))


def next_step_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.next_step_features(_t(spark, base_dir, "observations"))


def _split(spark, base_dir) -> DataFrame:
    return td.stored_split(_t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"), run_dir(spark, "split"))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split(spark, base_dir).select(spec.KEY, spec.TS, "split")


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the series and its split; the series is written once, as both read it."""
    run = run_dir(spark, "coverage")
    extended = td.stored_series(_t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"), run)
    split = series.chronological_split(td.stored_features(extended, run))
    return series.series_coverage(extended.withColumnRenamed("source", "part"), split.withColumnRenamed("split", "part"))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of the test rows' features; the counts are written once, as they are read twice."""
    counts = join(run_dir(spark, "drift"), "counts")
    drift.value_counts(_split(spark, base_dir)).write.parquet(counts)
    return drift.feature_drift(spark.read.parquet(counts))


def persistence_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.persistence_baseline(_split(spark, base_dir).where(F.col("split") == "test"))


# Forecast log, serving and accuracy.

def latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return predictions.latest_predictions(_t(spark, base_dir, "predictions"))


def date_prefix_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return predictions.date_prefix_filter(_t(spark, base_dir, "predictions"), PREFIX)


def period_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return predictions.period_filter(_t(spark, base_dir, "observations"), PERIOD_LO, PERIOD_HI)


def observed_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir, PERIOD_LO, PERIOD_HI)


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.residuals(_pairs(spark, base_dir))


def mae(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.mae(_pairs(spark, base_dir))


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.rmse(_pairs(spark, base_dir))


def mape(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.mape(_pairs(spark, base_dir))


def live_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.live_accuracy(_pairs(spark, base_dir, PERIOD_LO, PERIOD_HI))


def forecast_error_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.forecast_error_by_step(_t(spark, base_dir, "predictions"), _t(spark, base_dir, "observations"))


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error bands of the newest forecasts; the observed times include what the landed responses add."""
    obs, preds = _t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions")
    added = ingest_plan.added_rows(_t(spark, base_dir, "api_responses"), obs).drop("response_id")
    run = run_dir(spark, "intervals")
    intervals.misses(preds, series.observation_scan(obs).select(spec.KEY, spec.TS, spec.VALUE).union(added)).write.parquet(join(run, "misses"))
    return intervals.forecast_intervals(preds, spark.read.parquet(join(run, "misses")))


def forecast_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [_t(spark, base_dir, name) for name in ("stations", "predictions", "requests")]
    return outages.forecast_outages(*tables, *OUTAGE_PERIOD)


def serve_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _serve_predictions(spark, _t(spark, base_dir, "predictions"), PREFIX, run_dir(spark, "serve"))


def monitoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "monitoring")
    log = _store(spark, base_dir, "accuracy_log", run)
    return _monitoring_run(
        spark, _t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"), PERIOD_LO, PERIOD_HI, RUN_TIME, ACTIVE_MODEL, log, run
    ).accuracy


def accuracy_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.accuracy_bands(_t(spark, base_dir, "accuracy_log"))


def latest_gauges(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.latest_gauges(_t(spark, base_dir, "accuracy_log"))


def gauge_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.gauge_bands(_t(spark, base_dir, "accuracy_log"))


def accuracy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.accuracy_history(_t(spark, base_dir, "accuracy_log"), *HISTORY_DAYS)


# Request telemetry.

def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.request_counts(_t(spark, base_dir, "requests"))


def error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.error_counts(_t(spark, base_dir, "requests"))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.latency_histogram(_t(spark, base_dir, "requests"))


def request_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.request_error_rates(_t(spark, base_dir, "requests"))


def latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.latency_quantiles(_t(spark, base_dir, "requests"))


def latency_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.latency_percentiles_approx(_t(spark, base_dir, "requests"))


def telemetry_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "telemetry-stream")
    return run_telemetry_stream(spark, table_path(base_dir, "requests"), join(run, "out"), join(run, "checkpoint"))


def request_rates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "rates-stream")
    return run_request_rates_stream(spark, table_path(base_dir, "requests"), join(run, "out"), join(run, "checkpoint"))


# Training and forecasting.

def model_dir_for(spark: SparkSession, base_dir: str) -> str:
    """Where the models trained on ``base_dir``'s tables and the record of their runs are kept.

    The folder outlives the session and the rows: new observations do not call
    for a new model.
    """
    return join(durable_dir(spark), "models", hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16])


def _training(spark, base_dir, rows=None):
    model_dir = model_dir_for(spark, base_dir)
    return _training_run(
        spark, _t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"), model_dir, join(model_dir, "runs"), rows=rows
    )


def _trained_model(spark, base_dir, rows=None):
    """The model in use for these tables; the very first call for them trains it, from the split ``rows`` if they are at hand."""
    paths = model_paths(model_dir_for(spark, base_dir))
    try:
        return load_model(spark, *paths)
    except FileNotFoundError:
        _training(spark, base_dir, rows)
        return load_model(spark, *paths)


def training_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return _training(spark, base_dir).summary


def champion_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the current and a newer model and choose the one to serve; both runs join the run table."""
    model_dir = model_dir_for(spark, base_dir)
    return _champion_selection(spark, _t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"), model_dir, join(model_dir, "runs"))


def run_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on these tables and return the record of that run."""
    return _training(spark, base_dir).record


def train_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the ensemble: one row per tree with its weight, node count and depth."""
    model = _training(spark, base_dir).model
    return spark.createDataFrame(tree_summary(model), "tree int, weight double, nodes int, depth int")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.createDataFrame(feature_importances(_trained_model(spark, base_dir)), "feature string, importance double")


def score_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    split = _split(spark, base_dir)
    return _score_holdout(_trained_model(spark, base_dir, split), split.where(F.col("split") == "test"))


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the trained model to a fresh main path, load it back, and score the test rows with both."""
    split = _split(spark, base_dir)
    model = _trained_model(spark, base_dir, split)
    run = run_dir(spark, "model-save-load")
    main, champion = join(run, "main"), join(run, "champion")
    model.write().save(champion)
    loaded = load_model(spark, main, champion)
    test = split.where(F.col("split") == "test")
    a = _score_holdout(model, test).withColumnRenamed("prediction", "saved")
    b = _score_holdout(loaded, test).select(spec.KEY, spec.TS, F.col("prediction").alias("loaded"))
    return a.join(b, [spec.KEY, spec.TS]).select(spec.KEY, spec.TS, "label", "saved", "loaded")


def recursive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recursive_forecast(_t(spark, base_dir, "observations"), _trained_model(spark, base_dir))


def recursive_forecast_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recursive_forecast(_t(spark, base_dir, "observations"), mean_of_last_two())


def forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    _trained_model(spark, base_dir)
    run = run_dir(spark, "forecast")
    log = _store(spark, base_dir, "predictions", run)
    result = _forecast_run(spark, _t(spark, base_dir, "observations"), model_dir_for(spark, base_dir), log, run, FORECAST_MODEL_ID, RUN_TIME)
    return result.forecast


def daily_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay all days of the landed responses with the model in use, on a run copy of store and log."""
    model = _trained_model(spark, base_dir)
    run = run_dir(spark, "replay")
    store, log = (_store(spark, base_dir, name, run) for name in ("observations", "predictions"))
    return _daily_replay(spark, _t(spark, base_dir, "api_responses"), store, log, model, FORECAST_MODEL_ID, run)


def horizon_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    model = _trained_model(spark, base_dir)
    series_df = td.stored_series(_t(spark, base_dir, "history_lines"), _t(spark, base_dir, "observations"), run_dir(spark, "backtest"))
    return _horizon_backtest(series_df.drop("source"), model)
