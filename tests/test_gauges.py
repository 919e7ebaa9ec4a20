import datetime as dt

from nimbus.operators import gauges

LOG_SCHEMA = (
    "eval_id bigint, station_id string, evaluated_at timestamp_ntz, period_start timestamp_ntz, "
    "period_end timestamp_ntz, n bigint, mae double, rmse double, model_id string"
)
D = dt.datetime


def log_rows():
    p0, p1 = D(2025, 5, 1), D(2025, 5, 2)
    return [
        (1, "S1", D(2025, 6, 2, 10), p0, p1, 10, 0.5, 1.6, "a"),
        (2, "S1", D(2025, 6, 4, 10), p0, p1, 0, None, None, "b"),
        (3, "S1", D(2025, 6, 4, 10), p0, p1, 12, 2.5, None, "b"),
        (5, "S1", D(2025, 6, 3, 0), p0, p1, 9, 1.2, 3.0, "a"),
        (4, "S2", D(2025, 6, 1, 0), p0, p1, 0, None, None, "c"),
    ]


def test_latest_gauges_skip_nulls(spark):
    log = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    g = {r.station_id: r for r in gauges.latest_gauges(log).collect()}
    assert (g["S1"].mae, g["S1"].rmse, g["S1"].n, g["S1"].model_id) == (2.5, 3.0, 12, "b")
    assert g["S1"].as_of == D(2025, 6, 4, 10)
    assert g["S2"].mae is None and g["S2"].n == 0
    bands = {r.station_id: (r.mae_band, r.rmse_band) for r in gauges.gauge_bands(log).collect()}
    assert bands == {"S1": ("red", "red"), "S2": (None, None)}


def test_accuracy_bands_per_row(spark):
    log = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    b = {r.eval_id: (r.mae_band, r.rmse_band) for r in gauges.accuracy_bands(log).collect()}
    assert b[1] == ("green", "yellow") and b[2] == (None, None) and b[5] == ("yellow", "red")


def test_accuracy_history_holds_values(spark):
    log = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    h = {(r.station_id, r.day.day): (r.mae, r.rmse) for r in gauges.accuracy_history(log, dt.date(2025, 6, 1), dt.date(2025, 6, 5)).collect()}
    assert len(h) == 10
    assert h[("S1", 1)] == (None, None)
    assert h[("S1", 2)] == (0.5, 1.6)
    assert h[("S1", 3)] == (1.2, 3.0)  # evaluated at midnight of the 3rd, before the 4th
    assert h[("S1", 4)] == (2.5, 3.0)
    assert h[("S1", 5)] == (2.5, 3.0)
    assert h[("S2", 5)] == (None, None)


def test_midnight_check_counts_for_its_own_day_only(spark):
    rows = [(1, "S1", D(2025, 6, 2, 0), D(2025, 6, 1), D(2025, 6, 2), 5, 1.0, 1.0, "a")]
    h = {r.day.day: r.mae for r in gauges.accuracy_history(spark.createDataFrame(rows, LOG_SCHEMA), dt.date(2025, 6, 1), dt.date(2025, 6, 2)).collect()}
    assert h == {1: None, 2: 1.0}
