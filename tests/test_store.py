import datetime as dt


from conftest import OBS_SCHEMA, PRED_SCHEMA
from nimbus.sources.store import AppendOnlyTable, assign_prediction_ids, next_ids, observation_insert_ignore
from nimbus.plans.forecasting import append_batch

T0 = dt.datetime(2025, 1, 1)


def test_insert_ignore_first_write_wins(spark, scratch):
    store = AppendOnlyTable("observations", base=[], appends_dir=scratch)
    first = spark.createDataFrame([("S1", T0, 5.0), ("S1", T0 + dt.timedelta(hours=3), None)], OBS_SCHEMA)
    store.append(observation_insert_ignore(first, store.read(spark)), "a")
    second = spark.createDataFrame(
        [("S1", T0, 99.0), ("S1", T0 + dt.timedelta(hours=3), 1.0), ("S1", T0 + dt.timedelta(hours=6), 2.5)], OBS_SCHEMA
    )
    added = observation_insert_ignore(second, store.read(spark)).collect()
    assert [(r.ts, r.value) for r in added] == [(T0 + dt.timedelta(hours=6), 2.5)]
    store.append(spark.createDataFrame(added, OBS_SCHEMA), "b")
    assert observation_insert_ignore(second, store.read(spark)).count() == 0
    values = {r.ts: r.value for r in store.read(spark).collect()}
    assert values[T0] == 5.0 and values[T0 + dt.timedelta(hours=3)] is None


def test_prediction_ids_rise_and_repeats_are_kept(spark, scratch):
    log = AppendOnlyTable("predictions", base=[], appends_dir=scratch)
    existing = spark.createDataFrame([(7, 3, "S1", 1, T0, T0, 1.0, "m")], PRED_SCHEMA)
    log.append(existing, "seed")
    batch = spark.createDataFrame(
        [(s, k, T0 + dt.timedelta(hours=3 * k), 4.0) for s in ("S2", "S1") for k in (3, 1, 2)],
        "station_id string, step int, target_ts timestamp_ntz, prediction double",
    )
    rows = append_batch(spark, batch, log, dt.datetime(2025, 1, 2), "model-x", "b1").orderBy("prediction_id").collect()
    assert len(rows) == 6
    assert all(r.prediction_id > 7 and r.batch_id > 3 for r in rows)
    assert len({r.prediction_id for r in rows}) == 6
    for s in ("S1", "S2"):
        mine = [r for r in rows if r.station_id == s]
        assert [r.step for r in mine] == [1, 2, 3]
        assert len({r.batch_id for r in mine}) == 1
    assert len({r.batch_id for r in rows}) == 2
    assert {r.model_id for r in rows} == {"model-x"} and {r.issued_at for r in rows} == {dt.datetime(2025, 1, 2)}
    # The same batch appended again is kept whole, under new ids.
    again = append_batch(spark, batch, log, dt.datetime(2025, 1, 3), "model-x", "b2").collect()
    assert min(r.prediction_id for r in again) > max(r.prediction_id for r in rows)
    assert log.read(spark).count() == 13
    assert next_ids(log.read(spark))[0] == max(r.prediction_id for r in again)


def test_assign_ids_on_empty_log(spark):
    batch = spark.createDataFrame([("S1", 1, T0, 1.0)], "station_id string, step int, target_ts timestamp_ntz, prediction double")
    rows = assign_prediction_ids(batch, 0, 0, T0, "m").collect()
    assert rows[0].prediction_id >= 1 and rows[0].batch_id >= 1


def test_appends_outlive_the_object_that_made_them(spark, scratch):
    rows = spark.createDataFrame([("S1", T0, 1.0)], "station_id string, ts timestamp_ntz, value double")
    first = AppendOnlyTable("observations", base=[], appends_dir=scratch)
    first.append(observation_insert_ignore(rows, first.read(spark)), "run")
    later = AppendOnlyTable("observations", base=[], appends_dir=scratch)
    later.append(observation_insert_ignore(rows, later.read(spark)), "run")
    assert later.read(spark).count() == 1
