import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import OBS_SCHEMA, grid
from nimbus import spec
from nimbus.operators import features as feat
from nimbus.operators.resample import resample_mean

RISE_AND_FALL = [5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 7.5, 7.0, 6.5, 6.0, 5.5, 5.0, 4.5, 4.0]
START = dt.datetime(2025, 1, 1)


def test_next_step_features_rise_and_fall(spark):
    obs = spark.createDataFrame(grid(START, RISE_AND_FALL), OBS_SCHEMA)
    row = feat.next_step_features(obs).collect()[0]
    assert row.target_ts == dt.datetime(2025, 1, 2, 21, 0)
    expected = [-0.707107, 0.707107, 0.034398, 0.999408, 4.0, 4.5, 5.0, 7.5, 5.75, 1.224745, -0.5]
    for name, want in zip(spec.FEATURES, expected):
        assert getattr(row, name) == pytest.approx(want, abs=1e-6), name


def test_cycle_anchors(spark):
    obs = spark.createDataFrame([("S1", dt.datetime(2025, 6, 15, 0), 1.0), ("S1", dt.datetime(2025, 6, 15, 12), 1.0)], OBS_SCHEMA)
    rows = {r.ts.hour: r for r in feat.hour_cycle(obs).collect()}
    assert rows[0].hour_sin == pytest.approx(0, abs=1e-12) and rows[0].hour_cos == pytest.approx(1)
    assert rows[12].hour_sin == pytest.approx(0, abs=1e-12) and rows[12].hour_cos == pytest.approx(-1)
    jan2 = spark.createDataFrame([("S1", dt.datetime(2025, 1, 2, 17), 1.0)], OBS_SCHEMA)
    y = feat.year_cycle(jan2).collect()[0]
    assert (y.year_sin, y.year_cos) == (pytest.approx(0.034398, abs=1e-6), pytest.approx(0.999408, abs=1e-6))


def test_feature_table_lags_cross_a_hole(spark):
    # 10 rows 3 hours apart with a one-day hole after the fifth give two complete rows.
    times = [START + dt.timedelta(hours=3 * i) for i in range(5)] + [START + dt.timedelta(days=1, hours=3 * i) for i in range(5, 10)]
    rows = [("S1", t, float(i)) for i, t in enumerate(times)]
    out = feat.feature_table(spark.createDataFrame(rows, OBS_SCHEMA)).orderBy("ts").collect()
    assert len(out) == 2
    assert out[0].lag_8 == 0.0 and out[0].lag_1 == 7.0
    assert out[0].roll_mean_8 == pytest.approx(3.5)
    assert out[0].roll_std_8 == pytest.approx(math.sqrt(6.0))


def test_rolling_needs_eight_present_values(spark):
    vals = [1.0] * 8 + [None] + [2.0] * 9
    obs = spark.createDataFrame(grid(START, vals), OBS_SCHEMA)
    got = {r.ts: r.roll_mean_8 for r in feat.rolling_mean(obs).collect()}
    ordered = [got[t] for t in sorted(got)]
    assert ordered[8] == 1.0  # the eight ones before it
    assert all(v is None for v in ordered[9:17])  # the null is inside every frame
    assert ordered[17] == 2.0
    stds = {r.ts: r.roll_std_8 for r in feat.rolling_std(obs).collect()}
    assert stds[sorted(stds)[8]] == 0.0


def test_no_leakage_from_future_values(spark):
    base = grid(START, [float(i % 5) for i in range(30)])
    changed = list(base)
    changed[20] = (changed[20][0], changed[20][1], 99.0)
    a = {r.ts: r for r in feat.feature_table(spark.createDataFrame(base, OBS_SCHEMA)).collect()}
    b = {r.ts: r for r in feat.feature_table(spark.createDataFrame(changed, OBS_SCHEMA)).collect()}
    cut = base[20][1]
    for ts, row in a.items():
        if ts <= cut:
            assert {n: getattr(row, n) for n in spec.FEATURES} == {n: getattr(b[ts], n) for n in spec.FEATURES}


def test_stations_do_not_affect_each_other(spark):
    s1 = grid(START, [float(i) for i in range(20)], station="A")
    s2 = grid(START, [float(i * i) for i in range(20)], station="B")
    alone = sorted(feat.feature_table(spark.createDataFrame(s1, OBS_SCHEMA)).collect())
    both = feat.feature_table(spark.createDataFrame(s1 + s2, OBS_SCHEMA).repartition(7)).where(F.col("station_id") == "A")
    assert sorted(both.collect()) == alone


def test_next_step_matches_feature_table_row(spark):
    # The next-step features of a prefix equal the feature-table row at that time.
    vals = [float((i * 7) % 11) for i in range(30)]
    full = spark.createDataFrame(grid(START, vals), OBS_SCHEMA)
    table = {r.ts: r for r in feat.feature_table(full).collect()}
    for cut in (10, 17, 29):
        prefix = spark.createDataFrame(grid(START, vals[:cut]), OBS_SCHEMA)
        nxt = feat.next_step_features(prefix).collect()[0]
        row = table[nxt.target_ts]
        for n in spec.FEATURES:
            assert getattr(nxt, n) == pytest.approx(getattr(row, n), abs=1e-12), (cut, n)


def test_resample_mean_buckets(spark):
    rows = [
        ("S1", dt.datetime(2025, 1, 1, 0), 1.0),
        ("S1", dt.datetime(2025, 1, 1, 1), None),
        ("S1", dt.datetime(2025, 1, 1, 2), 3.0),
        ("S1", dt.datetime(2025, 1, 1, 3), 7.0),
        ("S1", dt.datetime(2025, 1, 1, 7), None),
        ("S1", dt.datetime(2025, 1, 1, 9), 9.0),
    ]
    out = {r.ts.hour: (r.value, r.n) for r in resample_mean(spark.createDataFrame(rows, OBS_SCHEMA)).collect()}
    assert out == {0: (2.0, 2), 3: (7.0, 1), 9: (9.0, 1)}


def _sparse_months():
    """A station with one row in some months, a dense month, empty months and NULLs, plus a short station."""
    rows = []
    for month in (1, 2, 4, 5, 6, 7, 8, 9, 11):
        rows.append(("S1", dt.datetime(2024, month, 15, 3), float(month)))
    rows += grid(dt.datetime(2024, 12, 31, 12), [1.0, None, 3.0, 4.0, 5.0, 6.0, None, 8.0, 9.0, 10.0, 11.0])
    rows += [("S2", dt.datetime(2024, 3, 1), 2.0), ("S2", dt.datetime(2024, 5, 1), None)]
    return rows


def test_blocked_windows_equal_whole_station_windows(spark):
    from nimbus.operators.series import over_blocks, station_window

    series = spark.createDataFrame(_sparse_months(), OBS_SCHEMA)
    whole = series.select("*", *[c.alias(n) for n, c in feat.feature_columns(window=station_window()).items()])
    blocked = over_blocks(series, feat.feature_columns())
    key = ["station_id", "ts"]
    a = whole.toPandas().sort_values(key).reset_index(drop=True)
    b = blocked.toPandas()[list(a.columns)].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) == len(_sparse_months())
    for col in spec.FEATURES:
        assert ((a[col] - b[col]).abs().fillna(0) < 1e-12).all() and (a[col].isna() == b[col].isna()).all(), col
    # The 8-row lag of 2025-01-01 03:00 reaches back over single-row months to August.
    jan = b[(b.station_id == "S1") & (b.ts == dt.datetime(2025, 1, 1, 3))].iloc[0]
    assert jan.lag_3 == 3.0 and jan.lag_8 == 8.0


def test_chronological_order_numbers_across_months(spark):
    from nimbus.operators.series import chronological_order

    rows = _sparse_months() + _sparse_months()[:3]  # repeated copies count once
    got = chronological_order(spark.createDataFrame(rows, OBS_SCHEMA)).where("station_id = 'S1'").orderBy("ts").collect()
    assert [r.seq for r in got] == list(range(1, 21))


def test_rows_reach_their_block_before_anything_sorts_them(spark):
    from nimbus.operators.series import over_blocks

    series = spark.createDataFrame(_sparse_months(), OBS_SCHEMA)
    plan = over_blocks(series, feat.feature_columns())._jdf.queryExecution().executedPlan().toString()
    _, shuffle, below = plan.rpartition("Exchange hashpartitioning(station_id")
    assert shuffle and "Sort" not in below


def test_training_rows_are_read_without_a_join(spark):
    from nimbus.operators.series import chronological_split

    rows = [("S1", START + dt.timedelta(days=d), float(d)) for d in range(6)] + [("S2", START, 0.0), ("S2", START + dt.timedelta(days=5), 5.0)]
    split = chronological_split(spark.createDataFrame(rows, OBS_SCHEMA), START + dt.timedelta(days=1), START + dt.timedelta(days=3))
    assert sorted((r.station_id, r.value, r.split) for r in split.collect()) == [
        ("S1", 0.0, "train"), ("S1", 1.0, "train"), ("S1", 4.0, "test"), ("S1", 5.0, "test"), ("S2", 0.0, "train"),
    ]
    plan = split.where("split = 'train'")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_feature_rows_take_one_sort_and_one_window_pass(spark):
    plan = feat.feature_table(spark.createDataFrame(_sparse_months(), OBS_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == plan.count("Sort [") == plan.count("Exchange") == 1


def test_coverage_reads_the_history_once(spark, tmp_path):
    from nimbus import catalog
    from nimbus.sources.tables import HISTORY_LINES

    times = [dt.datetime(2024, 12, 30) + dt.timedelta(hours=3 * i) for i in range(20)]
    lines = [("S1", "f.csv", i, f"{t:%Y-%m-%dT%H:%M},{i}.5") for i, t in enumerate(times)]
    spark.createDataFrame(lines, HISTORY_LINES).write.parquet(str(tmp_path / "history_lines.parquet"))
    spark.createDataFrame(grid(times[-1], [1.0, 2.0, 3.0]), OBS_SCHEMA).write.parquet(str(tmp_path / "observations.parquet"))
    out = catalog.series_coverage(spark, str(tmp_path))
    assert {r.part: r.n for r in out.collect()} == {"history": 20, "store": 2, "test": 5}
    assert not [f for f in out.inputFiles() if "history_lines" in f]
