import datetime as dt
import json

import pytest

from conftest import OBS_SCHEMA, PRED_SCHEMA, grid
from nimbus.operators.forecast import mean_of_last_two
from nimbus.plans.ingest import added_rows
from nimbus.plans.replay import daily_replay
from nimbus.plans.revision import archive_revision, corrected, read_corrections
from nimbus.sources.store import AppendOnlyTable
from nimbus.sources.tables import API_RESPONSES

START = dt.datetime(2025, 3, 1)
STEP = dt.timedelta(hours=3)


def answer(number, station, source, day, first, values, status=200):
    """A made-up service answer of ``day`` whose values begin at step ``first`` of the series."""
    times = [(START + STEP * (first + i)).isoformat(timespec="minutes") for i in range(len(values))]
    body = json.dumps({"hourly": {"time": times, "temperature_2m": values}})
    asked = START + dt.timedelta(days=day, hours=6)
    return (number, station, source, asked, 1.0, 1.0, None, None, None, None, status, body)


def landed(spark):
    rows = [
        answer(1, "S1", "forecast", 1, 6, [3.0, 4.5, 1.0, 7.0]),
        answer(2, "S2", "forecast", 1, 2, [1.0, None, 2.0]),
        answer(3, "S1", "archive", 2, 4, [9.0, 9.5, 3.5, 4.0, 2.0]),
        answer(4, "S1", "forecast", 3, 10, [5.0, 6.0, 8.0, 2.5, 0.5]),
        answer(5, "S2", "archive", 3, 0, [4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0]),
        answer(6, "S1", "archive", 4, 30, [1.0], status=500),
        answer(7, "S1", "archive", 5, 7, [4.25, 1.5]),
        answer(8, "S1", "forecast", 5, 14, [1.25, 3.0, None, 6.5]),
    ]
    return spark.createDataFrame(rows, API_RESPONSES)


def one_day_at_a_time(spark, responses, stored):
    """The same routine as a plain loop over days."""
    store = {(s, t): v for s, t, v in stored}
    forecasts, report = [], {}
    for day in sorted({r.requested_at.date() for r in responses.collect()}):
        now = spark.createDataFrame([(s, t, v) for (s, t), v in store.items()], OBS_SCHEMA)
        added = added_rows(responses.where(f"to_date(requested_at) = '{day}'"), now).collect()
        store.update({(r.station_id, r.ts): r.value for r in added})
        report[day] = [len(added), 0]
        for station in {r.station_id for r in added}:
            rows = sorted((t, v) for (s, t), v in store.items() if s == station)[-8:]
            if len(rows) < 8 or any(v is None for _, v in rows):
                continue
            report[day][1] += 1
            last, a, b = rows[-1][0], rows[-2][1], rows[-1][1]
            for step in range(1, 25):
                a, b = b, (a + b) / 2
                forecasts.append((day, station, last + STEP * step, b))
    for day in report:
        misses = [store[s, t] - p for d, s, t, p in forecasts if d == day and store.get((s, t)) is not None]
        n = len(misses)
        report[day] += [n, sum(map(abs, misses)) / n if n else None, (sum(m * m for m in misses) / n) ** 0.5 if n else None]
    return report, store, len(forecasts)


def test_replay_equals_running_each_day(spark, scratch):
    stored = grid(START, [1.0, 2.0, 4.0, 3.0, 5.0, None], "S1")
    spark.createDataFrame(stored, OBS_SCHEMA).write.parquet(f"{scratch}/observations")
    spark.createDataFrame([], PRED_SCHEMA).write.parquet(f"{scratch}/predictions")
    store, log = (AppendOnlyTable(n, [f"{scratch}/{n}"], f"{scratch}/{n}_added") for n in ("observations", "predictions"))
    responses = landed(spark)
    got = daily_replay(spark, responses, store, log, mean_of_last_two(), "mean", f"{scratch}/run").collect()
    want, final, logged = one_day_at_a_time(spark, responses, stored)
    assert {r.run_day for r in got} == set(want)
    for r in got:
        assert [r.added, r.stations, r.n, r.mae, r.rmse] == pytest.approx(want[r.run_day])
    assert sum(r.n for r in got) > 0
    assert {(r.station_id, r.ts): r.value for r in store.read(spark).collect()} == final
    ids = [r.prediction_id for r in log.read(spark).orderBy("issued_at", "station_id", "step").collect()]
    assert len(ids) == logged and ids == sorted(set(ids))


def test_archive_values_replace_forecast_values_once(spark, scratch):
    base = spark.createDataFrame(grid(START, [1.0, 2.0, 4.0, 3.0, 5.0, None], "S1"), OBS_SCHEMA)
    responses = landed(spark)
    first = archive_revision(spark, responses, base, f"{scratch}/fixes", f"{scratch}/one").collect()
    step = lambda r: (r.station_id, (r.ts - START) // STEP)
    assert {step(r): (r.old_value, r.new_value, r.response_id) for r in first} == {
        ("S1", 6): (3.0, 3.5, 3), ("S1", 7): (4.5, 4.25, 7), ("S1", 8): (1.0, 1.5, 7),
        ("S2", 2): (1.0, 6.0, 5), ("S2", 4): (2.0, 8.0, 5),
    }
    store = base.union(added_rows(responses, base).drop("response_id"))
    after = sorted(corrected(store, read_corrections(spark, f"{scratch}/fixes")).collect())
    assert len(after) == store.count()
    assert {step(r): r.value for r in after}["S1", 7] == 4.25
    again = archive_revision(spark, responses, base, f"{scratch}/fixes", f"{scratch}/two")
    assert sorted(again.collect()) == sorted(first)
    assert read_corrections(spark, f"{scratch}/fixes").count() == len(first)
