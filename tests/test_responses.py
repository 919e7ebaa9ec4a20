import datetime as dt
import json

from nimbus.plans import ingest as ing
from nimbus.sources import responses as rs
from nimbus.sources.store import AppendOnlyTable



def resp(spark, rows):
    schema = "response_id bigint, station_id string, source string, requested_at timestamp_ntz, latitude double, longitude double, start_date string, end_date string, past_days int, forecast_days int, http_status int, body string"
    full = [(i, s, src, at, 48.6, 7.7, None, None, None, None, status, body) for i, s, src, at, status, body in rows]
    return spark.createDataFrame(full, schema)


def body(times, values):
    return json.dumps({"latitude": 48.6, "hourly": {"time": times, "temperature_2m": values}})


T = dt.datetime(2025, 6, 1, 4)


def test_reasons_and_rows(spark):
    # Made-up responses for the test: a timeout, an error body, unequal arrays,
    # a body cut off mid-text, a body without times, and one good answer.
    df = resp(spark, [
        (1, "S1", "archive", T, None, None),
        (2, "S1", "archive", T, 503, '{"error": true}'),
        (3, "S1", "forecast", T, 200, body(["2025-01-01T00:00", "2025-01-01T01:00"], [1.0])),
        (4, "S1", "forecast", T, 200, body(["2025-01-01T00:00"], [1.0])[:-5]),
        (5, "S1", "forecast", T, 200, json.dumps({"hourly": {"temperature_2m": [1.0]}})),
        (6, "S1", "forecast", T, 200, body(["2025-01-01T00:00", "2025-01-01T01:00", "2025-01-01T03:00"], [1.0, None, 3.0])),
    ])
    reasons = {r.response_id: r.reason for r in rs.ingest_errors(df).collect()}
    assert reasons == {1: "timeout", 2: "http_error", 3: "length_mismatch", 4: "malformed", 5: "malformed"}
    rows = rs.payload_to_rows(df).orderBy("position").collect()
    assert [(r.response_id, r.position, r.ts, r.value) for r in rows] == [
        (6, 0, dt.datetime(2025, 1, 1, 0), 1.0),
        (6, 1, dt.datetime(2025, 1, 1, 1), None),
        (6, 2, dt.datetime(2025, 1, 1, 3), 3.0),
    ]


def test_first_applied_response_wins_and_rerun_adds_nothing(spark, scratch):
    hours = [f"2025-01-01T{h:02d}:00" for h in range(6)]
    df = resp(spark, [
        (10, "S1", "forecast", T, 200, body(hours, [6.0] * 6)),
        (11, "S1", "archive", T, 200, body(hours, [5.0] * 6)),
        (12, "S1", "archive", T - dt.timedelta(days=1), 200, body(hours[3:], [4.0] * 3)),
        (13, "S1", "archive", T, 200, body(hours, [1.0] * 5)),
    ])
    merged = {r.ts.hour: (r.value, r.source, r.response_id) for r in ing.merge_sources(df).collect()}
    assert merged == {0: (5.0, "archive", 11), 3: (4.0, "archive", 12)}
    counts = {r.source: r.buckets for r in ing.ingest_counts(df).collect()}
    assert counts == {"archive": 3, "forecast": 2, None: 5}
    store = AppendOnlyTable("observations", base=[], appends_dir=f"{scratch}/store")
    seed = spark.createDataFrame([("S1", dt.datetime(2025, 1, 1, 0), None)], "station_id string, ts timestamp_ntz, value double")
    store.append(seed, "seed")
    first = ing.ingest_run(spark, df, store, f"{scratch}/run1", label="r1")
    assert [(r.ts.hour, r.value, r.response_id) for r in first.added.collect()] == [(3, 4.0, 12)]
    assert {r.response_id for r in first.errors.collect()} == {13}
    second = ing.ingest_run(spark, df, store, f"{scratch}/run2", label="r2")
    assert second.added.count() == 0


def test_request_plans(spark):
    stations = spark.createDataFrame([("S1", 0.0, 0.0), ("S2", 48.6, 7.7)], "station_id string, latitude double, longitude double")
    plan = {r.station_id: r for r in rs.archive_request_plan(stations, dt.date(2025, 6, 30)).collect()}
    assert plan["S1"].start_date == "2025-05-21" and plan["S1"].end_date == "2025-06-25"
    recent = rs.recent_request_plan(stations).collect()
    assert {(r.past_days, r.forecast_days, r.hourly) for r in recent} == {(7, 1, "temperature_2m")}


def test_fetch_through_injected_transport(spark):
    stations = spark.createDataFrame([("S1", 48.6, 7.7), ("S2", 0.0, 0.0)], "station_id string, latitude double, longitude double")
    plan = rs.recent_request_plan(stations)

    def factory():
        def get(url, params):
            if params["latitude"] == 0.0:
                return 500, '{"error": true}'
            return 200, rs.landed_body(["2025-01-01T00:00"], [1.5])

        return get

    landed = {r.station_id: r for r in rs.fetch(plan, "forecast", factory).collect()}
    assert landed["S1"].http_status == 200 and landed["S2"].http_status == 500
    assert landed["S1"].past_days == 7
