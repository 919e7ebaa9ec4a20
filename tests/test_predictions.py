import datetime as dt

import pytest

from conftest import OBS_SCHEMA, PRED_SCHEMA
from nimbus.operators import accuracy as acc
from nimbus.operators.predictions import date_prefix_filter, latest_predictions, observed_vs_predicted, period_filter
from nimbus.sources.store import records_export

T0 = dt.datetime(2025, 1, 1)


def test_last_written_batch_wins(spark):
    rows = [
        (1, 1, "S1", 1, dt.datetime(2025, 1, 2), T0, 1.0, "a"),
        (2, 2, "S1", 1, dt.datetime(2024, 12, 30), T0, 2.0, "b"),
        (3, 3, "S2", 1, dt.datetime(2025, 1, 2), T0, None, "c"),
    ]
    out = {r.station_id: (r.prediction, r.model_id) for r in latest_predictions(spark.createDataFrame(rows, PRED_SCHEMA)).collect()}
    assert out == {"S1": (2.0, "b"), "S2": (None, "c")}


def _log(spark, times):
    return spark.createDataFrame([(i, i, "S1", 1, T0, t, 1.0, "m") for i, t in enumerate(times)], PRED_SCHEMA)


def test_date_prefixes(spark):
    times = [dt.datetime(2025, 1, d, h) for d in (1, 5, 9, 10, 31) for h in (0, 6)] + [dt.datetime(2025, 2, 1)]
    log = _log(spark, times)
    jan = {r.target_ts for r in date_prefix_filter(log, "2025-01").collect()}
    assert jan == {t for t in times if t.month == 1}
    first_days = {r.target_ts for r in date_prefix_filter(log, "2025-01-0_").collect()}
    assert first_days == {t for t in times if t.month == 1 and t.day <= 9}
    assert date_prefix_filter(log, "").count() == len(times)
    assert {r.target_ts for r in date_prefix_filter(log, "2025-01-05 06").collect()} == {dt.datetime(2025, 1, 5, 6)}
    assert date_prefix_filter(log, "%-31").count() == 2


def test_period_bounds_compare_as_text(spark):
    rows = [("S1", T0 + dt.timedelta(hours=3 * i), float(i)) for i in range(16)]
    obs = spark.createDataFrame(rows + rows[:3], OBS_SCHEMA)
    day = period_filter(obs, "2025-01-01", "2025-01-02").collect()
    assert sorted(r.ts.hour for r in day) == [0, 3, 6, 9, 12, 15, 18, 21]
    inclusive = period_filter(obs, "2025-01-01 03:00:00", "2025-01-02 00:00:00").collect()
    assert len(inclusive) == 8 and max(r.ts for r in inclusive) == dt.datetime(2025, 1, 2)


def test_no_shared_times_gives_empty_result(spark):
    obs = spark.createDataFrame([("S1", T0, 1.0)], OBS_SCHEMA)
    log = _log(spark, [T0 + dt.timedelta(hours=3)])
    pairs = observed_vs_predicted(obs, log)
    assert pairs.count() == 0
    assert acc.live_accuracy(pairs).count() == 0


def test_metrics_and_zero_actual(spark):
    obs = spark.createDataFrame([("S1", T0, 0.0), ("S1", T0 + dt.timedelta(hours=3), None), ("S1", T0 + dt.timedelta(hours=6), 2.0)], OBS_SCHEMA)
    log = spark.createDataFrame(
        [(1, 1, "S1", 1, T0, T0, 1.0, "m"), (2, 1, "S1", 2, T0, T0 + dt.timedelta(hours=3), 5.0, "m"), (3, 1, "S1", 3, T0, T0 + dt.timedelta(hours=6), 3.0, "m")],
        PRED_SCHEMA,
    )
    pairs = observed_vs_predicted(obs, log)
    m = acc.mape(pairs).collect()[0]
    assert m.n == 2 and m.zero_actuals == 1
    assert m.mape == pytest.approx(100 * (2**52 + 0.5) / 2, rel=1e-12)
    live = acc.live_accuracy(pairs).collect()[0]
    assert live.n == 3 and live.mae == 1.0 and live.rmse == 1.0
    res = {r.ts: r for r in acc.residuals(pairs).collect()}
    assert res[T0 + dt.timedelta(hours=3)].error is None
    assert res[T0 + dt.timedelta(hours=6)].sq_error == 1.0


def test_records_round_trip(spark):
    import json

    latest = latest_predictions(_log(spark, [T0, T0 + dt.timedelta(hours=3)]))
    for r in records_export(latest).collect():
        obj = json.loads(r.json)
        assert set(obj) == {"station_id", "target_ts", "prediction", "model_id"}
        assert obj["target_ts"] == r.target_ts.strftime("%Y-%m-%d %H:%M:%S")
        assert obj["prediction"] == 1.0
