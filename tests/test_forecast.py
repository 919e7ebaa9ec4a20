import datetime as dt
import statistics

import pytest

from conftest import OBS_SCHEMA, grid
from nimbus import spec
from nimbus.operators.forecast import (
    ExpressionModel,
    constant_model,
    linear_model,
    mean_of_last_two,
    recursive_forecast,
    skipped_stations,
)

START = dt.datetime(2025, 1, 1)
RISE_AND_FALL = [5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 7.5, 7.0, 6.5, 6.0, 5.5, 5.0, 4.5, 4.0]


def brute_force(values, predict, horizon):
    """Reference recursion over a Python list, newest value last."""
    hist = list(values)
    out = []
    for _ in range(horizon):
        last8 = hist[-8:]
        present = [v for v in last8 if v is not None]
        feats = {
            "lag_1": hist[-1], "lag_2": hist[-2], "lag_3": hist[-3], "lag_8": hist[-8],
            "roll_mean_8": statistics.fmean(present) if present else None,
            "roll_std_8": statistics.stdev(present) if len(present) >= 2 else None,
        }
        p = predict(feats)
        out.append(p)
        hist.append(p)
    return out


def test_linear_recursion_example(spark):
    obs = spark.createDataFrame(grid(START, RISE_AND_FALL) + grid(START, [1.0] * 7, station="SHORT"), OBS_SCHEMA)
    out = recursive_forecast(obs, mean_of_last_two()).orderBy("station_id", "step").collect()
    assert {r.station_id for r in out} == {"S1"}
    assert [r.prediction for r in out[:3]] == [4.25, 4.125, 4.1875]
    assert [r.step for r in out] == list(range(1, 25))
    last = START + dt.timedelta(hours=3 * 14)
    assert [r.target_ts for r in out] == [last + dt.timedelta(hours=3 * k) for k in range(1, 25)]
    skipped = skipped_stations(obs).collect()
    assert [(r.station_id, r.n_rows) for r in skipped] == [("SHORT", 7)]


def test_constant_model(spark):
    obs = spark.createDataFrame(grid(START, RISE_AND_FALL), OBS_SCHEMA)
    out = recursive_forecast(obs, constant_model(10.0), horizon=5).collect()
    assert len(out) == 5 and all(r.prediction == 10.0 for r in out)


def test_recursion_matches_brute_force_with_rolling_features(spark):
    # A model using the rolling statistics, so errors in the shifted window show.
    coefs = {"lag_1": 0.5, "lag_3": 0.2, "lag_8": 0.1, "roll_mean_8": 0.15, "roll_std_8": 0.3}
    model = linear_model(coefs, intercept=0.25)
    values = [float((i * 37) % 13) - 3.0 for i in range(20)]
    values[15] = None  # a missing reading inside the newest rows
    obs = spark.createDataFrame(grid(START, values), OBS_SCHEMA)
    got = [r.prediction for r in recursive_forecast(obs, model).orderBy("step").collect()]

    def predict(f):
        if any(f[k] is None for k in coefs):
            return None
        return 0.25 + sum(c * f[k] for k, c in coefs.items())

    want = brute_force(values, predict, spec.HORIZON)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or g == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_many_stations_in_one_pass(spark):
    rows = []
    for s in range(30):
        rows += grid(START, [float(s + i) for i in range(10)], station=f"S{s:02d}")
    obs = spark.createDataFrame(rows, OBS_SCHEMA).repartition(5)
    out = recursive_forecast(obs, mean_of_last_two(), horizon=3).collect()
    assert len(out) == 90
    by = {(r.station_id, r.step): r.prediction for r in out}
    assert by[("S03", 1)] == pytest.approx((12 + 11) / 2)


def test_expression_model_through_transform(spark):
    # The generic path (a model with transform) gives the same answers.
    class Wrapped:
        def transform(self, df):
            return mean_of_last_two().transform(df)

    obs = spark.createDataFrame(grid(START, RISE_AND_FALL), OBS_SCHEMA)
    a = [r.prediction for r in recursive_forecast(obs, Wrapped(), horizon=6).orderBy("step").collect()]
    b = [r.prediction for r in recursive_forecast(obs, mean_of_last_two(), horizon=6).orderBy("step").collect()]
    assert a == b
    assert isinstance(mean_of_last_two(), ExpressionModel)
