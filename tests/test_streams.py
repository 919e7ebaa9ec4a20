import datetime as dt
import json
from pyspark.sql import functions as F

from conftest import expose, land_files

from nimbus.operators import telemetry as tm
from nimbus.plans import ingest as ing
from nimbus.streaming import telemetry as stream
from nimbus.streaming.ingest import run_ingest_stream
from nimbus.streaming.telemetry import run_request_rates_stream, run_telemetry_stream

UTC = dt.timezone.utc
REQ_SCHEMA = (
    "request_id bigint, ts timestamp, received_at timestamp, method string, endpoint string, query string, "
    "status int, latency_s double, model_id string"
)


def requests_rows():
    t0 = dt.datetime(2025, 6, 1, 12, tzinfo=UTC)
    rows = []
    for i in range(300):
        t = t0 + dt.timedelta(seconds=(i * 613) % 1800)
        rows.append((i, t, t, "GET", ["/predictions", "/health", "/Predictions "][i % 3], None, [200, 500, 404][i % 5 % 3], None if i % 37 == 0 else (i % 23) / 7, "m"))
    return rows + rows[10:14]  # re-sent lines


def test_telemetry_stream_equals_batch_whatever_the_split(spark, scratch):
    df = spark.createDataFrame(requests_rows(), REQ_SCHEMA).withColumn("_part", F.col("request_id") % 4)
    files = land_files(df, "_part", 4, f"{scratch}/src")
    batch = {r.endpoint: r for r in tm.latency_histogram(df.drop("_part")).collect()}
    counts = {r.endpoint: r.requests for r in tm.request_counts(df.drop("_part")).collect()}
    # The stream stops after two files, then restarts from its checkpoint when two more arrive.
    live = expose(files[:2], f"{scratch}/live")
    run_telemetry_stream(spark, live, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expose(files[2:], live)
    out = {r.endpoint: r for r in run_telemetry_stream(spark, live, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1).collect()}
    assert set(out) == set(batch)
    for ep, r in out.items():
        assert r.requests == counts[ep]
        assert list(r.bucket_counts) == list(batch[ep].bucket_counts)
        assert r.latency_count == batch[ep].latency_count
        assert abs(r.latency_sum - batch[ep].latency_sum) < 1e-9


def test_rates_stream_equals_batch(spark, scratch):
    df = spark.createDataFrame(requests_rows(), REQ_SCHEMA).withColumn("_part", F.col("request_id") % 3)
    src = expose(land_files(df, "_part", 3, f"{scratch}/src"), f"{scratch}/live")
    got = {(r.endpoint, r.window_start): r for r in run_request_rates_stream(spark, src, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1).collect()}
    rates = {(r.endpoint, r.window_start): r for r in tm.request_error_rates(df.drop("_part")).collect()}
    quant = {(r.endpoint, r.window_start): r for r in tm.latency_quantiles(df.drop("_part")).collect()}
    assert set(got) == set(rates)
    for k, r in got.items():
        assert abs(r.req_rate - rates[k].req_rate) < 1e-12 and abs(r.err_rate - rates[k].err_rate) < 1e-12
        for q in ("p50", "p95", "p99"):
            a, b = getattr(r, q), getattr(quant[k], q)
            assert (a is None and b is None) or abs(a - b) < 1e-12


def body(times, values):
    return json.dumps({"hourly": {"time": times, "temperature_2m": values}})


def test_ingest_stream_restart_is_exactly_once(spark, scratch):
    schema = "response_id bigint, station_id string, source string, requested_at timestamp_ntz, latitude double, longitude double, start_date string, end_date string, past_days int, forecast_days int, http_status int, body string"
    t = dt.datetime(2025, 6, 1)
    rows = []
    for i in range(12):
        hours = [f"2025-01-0{1 + i % 3}T{h:02d}:00" for h in range(i % 4, 12)]
        rows.append((i + 1, f"S{i % 2}", ["archive", "forecast"][i % 2], t, 1.0, 1.0, None, None, None, None, 200 if i != 5 else 500, body(hours, [float(i)] * len(hours))))
    df = spark.createDataFrame(rows, schema)
    store = spark.createDataFrame([("S0", dt.datetime(2025, 1, 1, 6), None)], "station_id string, ts timestamp_ntz, value double")
    store.write.parquet(f"{scratch}/store")
    files = land_files(df.withColumn("_part", ((F.col("response_id") - 1) / 3).cast("int")), "_part", 4, f"{scratch}/land")
    expected = ing.added_rows(df, spark.read.parquet(f"{scratch}/store"), order="arrival")
    want = sorted((r.station_id, r.ts, r.value, r.response_id) for r in expected.collect())
    live = expose(files[:1], f"{scratch}/live")
    run_ingest_stream(spark, live, [f"{scratch}/store"], f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expose(files[1:], live)
    got = run_ingest_stream(spark, live, [f"{scratch}/store"], f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert sorted((r.station_id, r.ts, r.value, r.response_id) for r in got.collect()) == want
    assert len(want) > 0


def test_late_requests_count_after_days_and_a_restart(spark, scratch):
    t0 = dt.datetime(2025, 6, 1, 0, 0, 10, tzinfo=UTC)
    rows = []
    for part, hours in enumerate((72, 30, 0)):  # each file is more than a day older than the one before
        for i in range(40):
            t = t0 + dt.timedelta(hours=hours, seconds=i * 3)
            rows.append((100 * part + i, t, t, "GET", "/predictions", None, 200, 0.1, "m"))
    df = spark.createDataFrame(rows, REQ_SCHEMA).withColumn("_part", F.floor(F.col("request_id") / 100))
    files = land_files(df, "_part", 3, f"{scratch}/src")
    live = expose(files[:2], f"{scratch}/live")
    run_request_rates_stream(spark, live, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expose(files[2:], live)
    got = run_request_rates_stream(spark, live, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1).collect()
    want = tm.request_error_rates(df.drop("_part")).collect()
    assert {(r.window_start, r.req_rate) for r in got} == {(r.window_start, r.req_rate) for r in want}


def test_merged_counts_hold_every_batch_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(stream, "FANOUT", 2)
    rows = requests_rows()
    rows += [(900, None, None, "GET", "/predictions", None, 200, 0.2, "m")] * 2
    df = spark.createDataFrame(rows, REQ_SCHEMA).withColumn("_part", F.col("request_id") % 5)
    again = df.where("request_id % 50 = 0").withColumn("_part", F.lit(5))  # lines sent again in a later file
    files = land_files(df.union(again), "_part", 6, f"{scratch}/src")
    live = expose(files[:3], f"{scratch}/live")
    run_telemetry_stream(spark, live, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expose(files[3:], live)
    got = run_telemetry_stream(spark, live, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1).collect()
    want = tm.request_counts(df).collect()
    assert {(r.endpoint, r.requests) for r in got} == {(r.endpoint, r.requests) for r in want}
    assert stream.covering_folders(6) == ["level-2-0", "level-1-2"]
