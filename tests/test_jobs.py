import datetime as dt
import json
import os

import pytest

from conftest import OBS_SCHEMA, PRED_SCHEMA, grid
from nimbus import catalog
from nimbus.operators.forecast import mean_of_last_two
from nimbus.plans.backtest import horizon_backtest
from nimbus.plans.monitoring import monitoring_run, serve_predictions
from nimbus.sources.store import AppendOnlyTable, create_tables

START = dt.datetime(2025, 1, 1)
LOG_SCHEMA = (
    "eval_id bigint, station_id string, evaluated_at timestamp_ntz, period_start timestamp_ntz, "
    "period_end timestamp_ntz, n bigint, mae double, rmse double, model_id string"
)


def test_backtest_matches_brute_force(spark):
    values = [float((i * 5) % 7) for i in range(40)]
    values[25] = None
    series_df = spark.createDataFrame(grid(START, values), OBS_SCHEMA)
    origin_start = START + dt.timedelta(hours=3 * 20)
    got = {(r.model, r.step): r for r in horizon_backtest(series_df, mean_of_last_two(), origin_start, horizon=4).collect()}
    errors = {}
    for o in range(len(values)):
        if o < 7 or START + dt.timedelta(hours=3 * o) < origin_start:
            continue
        hist = values[o - 7:o + 1]
        for name in ("model", "persistence"):
            h = list(hist)
            for step in range(1, 5):
                if name == "model":
                    p = None if h[-1] is None or h[-2] is None else (h[-1] + h[-2]) / 2
                else:
                    p = h[-1]
                h.append(p)
                t = o + step
                if p is not None and t < len(values) and values[t] is not None:
                    errors.setdefault((name, step), []).append(abs(values[t] - p))
    assert set(got) == set(errors)
    for key, errs in errors.items():
        assert got[key].n == len(errs)
        assert got[key].mae == pytest.approx(sum(errs) / len(errs))


def test_monitoring_run_logs_new_checks(spark, scratch):
    obs = spark.createDataFrame(grid(START, [1.0, 2.0, None, 4.0]) + grid(START, [5.0], station="S2"), OBS_SCHEMA)
    preds = spark.createDataFrame(
        [(i + 1, 1, "S1", i + 1, START, START + dt.timedelta(hours=3 * i), 1.5, "m") for i in range(4)], PRED_SCHEMA
    )
    log = AppendOnlyTable("accuracy_log", base=[], appends_dir=f"{scratch}/log")
    log.append(spark.createDataFrame([(41, "S9", START, START, START, 1, 0.1, 0.1, "old")], LOG_SCHEMA), "seed")
    res = monitoring_run(spark, obs, preds, "2025-01-01", "2025-01-02", dt.datetime(2025, 1, 3), "gbt_v8", log, f"{scratch}/run")
    rows = res.accuracy.collect()
    assert [(r.station_id, r.n, r.mae, r.rmse, r.model_id) for r in rows] == [("S1", 4, pytest.approx(1.1667), pytest.approx(1.5), "gbt_v8")]
    appended = res.appended.collect()
    assert appended[0].eval_id > 41 and appended[0].period_start == START
    assert log.read(spark).count() == 2
    records = [json.loads(line) for f in os.listdir(f"{scratch}/run/records") if f.startswith("part-") for line in open(f"{scratch}/run/records/{f}")]
    assert len(records) == 4 and {r["ts"] for r in records} >= {"2025-01-01 00:00:00"}


def test_serve_predictions_exports_records(spark, scratch):
    preds = spark.createDataFrame(
        [(1, 1, "S1", 1, START, START, 1.0, "a"), (2, 2, "S1", 1, START, START, 2.0, "b"), (3, 2, "S1", 2, START, START + dt.timedelta(days=40), 3.0, "b")],
        PRED_SCHEMA,
    )
    rows = serve_predictions(spark, preds, "2025-01", f"{scratch}/serve").collect()
    assert [(r.prediction, r.model_id) for r in rows] == [(2.0, "b")]
    files = [f for f in os.listdir(f"{scratch}/serve/records") if f.startswith("part-")]
    lines = [json.loads(line) for f in files for line in open(f"{scratch}/serve/records/{f}")]
    assert lines == [{"station_id": "S1", "target_ts": "2025-01-01 00:00:00", "prediction": 2.0, "model_id": "b"}]


def test_create_tables_is_idempotent(spark, scratch):
    create_tables(spark, scratch)
    create_tables(spark, scratch)
    assert spark.read.parquet(f"{scratch}/observations.parquet").count() == 0
    assert spark.read.parquet(f"{scratch}/predictions.parquet").columns[0] == "prediction_id"


def test_first_scoring_trains_on_the_rows_it_has_stored(spark, tmp_path, monkeypatch):
    class Trained(Exception):
        pass

    def train(*_, rows):
        seen.append(rows)
        raise Trained

    seen, stored = [], spark.range(1)
    for name, stand_in in (("_t", lambda *_: None), ("_split", lambda *_: stored), ("_training_run", train)):
        monkeypatch.setattr(catalog, name, stand_in)
    for query in (catalog.score_holdout, catalog.model_save_load):
        with pytest.raises(Trained):
            query(spark, str(tmp_path))
    assert all(rows is stored for rows in seen) and len(seen) == 2
