"""Queries over the stored tables against their DuckDB statements.

The tables come from ``$TEST_DATA_DIR/sf0.001`` (and the odd copy when
present).  Each pair is a library query and the SQL constant written
beside its code.
"""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from nimbus import catalog
from nimbus.operators import accuracy, features, gaps, gauges, intervals, outages, predictions, series, telemetry
from nimbus.operators.forecast import RECURSIVE_FORECAST_LINEAR_SQL
from nimbus.plans import ingest, revision, training_data
from nimbus.sources import history_csv, responses

TABLES = ["stations", "history_lines", "api_responses", "observations", "predictions", "requests", "accuracy_log"]

PAIRS = predictions.observed_vs_predicted_sql(None, None)
PERIOD = predictions.observed_vs_predicted_sql(catalog.PERIOD_LO, catalog.PERIOD_HI)

CASES = {
    "csv_history_scan": (catalog.csv_history_scan, history_csv.CSV_HISTORY_SCAN_SQL),
    "timestamp_text": (catalog.timestamp_text, history_csv.TIMESTAMP_TEXT_SQL),
    "resample_mean": (catalog.resample_mean, training_data.RESAMPLE_MEAN_SQL),
    "observation_scan": (catalog.observation_scan, series.OBSERVATION_SCAN_SQL),
    "drop_incomplete": (catalog.drop_incomplete, series.DROP_INCOMPLETE_SQL),
    "chronological_order": (catalog.chronological_order, series.CHRONOLOGICAL_ORDER_SQL),
    "recent_history": (catalog.recent_history, series.RECENT_HISTORY_SQL),
    "time_offsets": (catalog.time_offsets, series.TIME_OFFSETS_SQL),
    "rows_after_history": (catalog.rows_after_history, training_data.ROWS_AFTER_HISTORY_SQL),
    "extend_history": (catalog.extend_history, training_data.EXTEND_HISTORY_SQL),
    "feature_table": (catalog.feature_table, training_data.FEATURE_TABLE_SQL),
    "chronological_split": (catalog.chronological_split, training_data.CHRONOLOGICAL_SPLIT_SQL),
    "series_coverage": (catalog.series_coverage, training_data.SERIES_COVERAGE_SQL),
    "persistence_baseline": (catalog.persistence_baseline, training_data.PERSISTENCE_BASELINE_SQL),
    "observation_insert_ignore": (catalog.observation_insert_ignore, training_data.OBSERVATION_INSERT_IGNORE_SQL),
    "lag_features": (catalog.lag_features, features.LAG_FEATURES_SQL),
    "rolling_mean": (catalog.rolling_mean, features.ROLLING_MEAN_SQL),
    "rolling_std": (catalog.rolling_std, features.ROLLING_STD_SQL),
    "trend": (catalog.trend, features.TREND_SQL),
    "hour_cycle": (catalog.hour_cycle, features.HOUR_CYCLE_SQL),
    "year_cycle": (catalog.year_cycle, features.YEAR_CYCLE_SQL),
    "next_step_features": (catalog.next_step_features, features.NEXT_STEP_FEATURES_SQL),
    "payload_to_rows": (catalog.payload_to_rows, responses.PAYLOAD_TO_ROWS_SQL),
    "ingest_errors": (catalog.ingest_errors, responses.INGEST_ERRORS_SQL),
    "merge_sources": (catalog.merge_sources, ingest.MERGE_SOURCES_SQL),
    "ingest_counts": (catalog.ingest_counts, ingest.INGEST_COUNTS_SQL),
    "gap_backfill_plan": (catalog.gap_backfill_plan, gaps.GAP_BACKFILL_PLAN_SQL),
    "forecast_intervals": (catalog.forecast_intervals, intervals.FORECAST_INTERVALS_SQL_TEMPLATE.format(ingested=ingest.INGEST_RUN_SQL)),
    "ingest_run": (catalog.ingest_run, ingest.INGEST_RUN_SQL),
    "archive_revision": (catalog.archive_revision, revision.ARCHIVE_REVISION_SQL),
    "feature_drift": (catalog.feature_drift, training_data.FEATURE_DRIFT_SQL),
    "forecast_outages": (catalog.forecast_outages, outages.forecast_outages_sql(*catalog.OUTAGE_PERIOD)),
    "latest_predictions": (catalog.latest_predictions, predictions.LATEST_PREDICTIONS_NULLSAFE_SQL),
    "date_prefix_filter": (catalog.date_prefix_filter, predictions.date_prefix_filter_sql(catalog.PREFIX)),
    "period_filter": (catalog.period_filter, predictions.period_filter_sql(catalog.PERIOD_LO, catalog.PERIOD_HI)),
    "observed_vs_predicted": (catalog.observed_vs_predicted, PERIOD),
    "residuals": (catalog.residuals, accuracy.residuals_sql(PAIRS)),
    "mae": (catalog.mae, accuracy.mae_sql(PAIRS)),
    "rmse": (catalog.rmse, accuracy.rmse_sql(PAIRS)),
    "mape": (catalog.mape, accuracy.mape_sql(PAIRS)),
    "live_accuracy": (catalog.live_accuracy, accuracy.live_accuracy_sql(PERIOD)),
    "forecast_error_by_step": (catalog.forecast_error_by_step, accuracy.FORECAST_ERROR_BY_STEP_SQL),
    "serve_predictions": (catalog.serve_predictions, predictions.serve_predictions_sql(catalog.PREFIX)),
    "accuracy_bands": (catalog.accuracy_bands, gauges.ACCURACY_BANDS_SQL),
    "latest_gauges": (catalog.latest_gauges, gauges.LATEST_GAUGES_SQL),
    "gauge_bands": (catalog.gauge_bands, gauges.GAUGE_BANDS_SQL),
    "accuracy_history": (catalog.accuracy_history, gauges.ACCURACY_HISTORY_SQL),
    "request_counts": (catalog.request_counts, telemetry.REQUEST_COUNTS_SQL),
    "error_counts": (catalog.error_counts, telemetry.ERROR_COUNTS_SQL),
    "latency_histogram": (catalog.latency_histogram, telemetry.LATENCY_HISTOGRAM_SQL),
    "request_error_rates": (catalog.request_error_rates, telemetry.REQUEST_ERROR_RATES_SQL),
    "latency_quantiles": (catalog.latency_quantiles, telemetry.LATENCY_QUANTILES_SQL),
    "recursive_forecast_linear": (catalog.recursive_forecast_linear, RECURSIVE_FORECAST_LINEAR_SQL),
}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return [(0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple):
        return isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is absent")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    base, con = tables
    query, sql = CASES[name]
    got = query(spark, base).toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]
