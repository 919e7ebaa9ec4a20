import datetime as dt
from collections import defaultdict

import pytest

from nimbus import spec
from nimbus.operators import telemetry as tm

UTC = dt.timezone.utc
REQ_SCHEMA = (
    "request_id bigint, ts timestamp, received_at timestamp, method string, endpoint string, query string, "
    "status int, latency_s double, model_id string"
)
T0 = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=UTC)


def req(i, seconds, endpoint="/predictions", status=200, latency=0.02):
    t = T0 + dt.timedelta(seconds=seconds)
    return (i, t, t, "GET", endpoint, None, status, latency, "m")


def test_quantile_example(spark):
    rows = [req(i, i) for i in range(4)]
    out = tm.latency_quantiles(spark.createDataFrame(rows, REQ_SCHEMA)).collect()
    full = [r for r in out if r.window_start == dt.datetime(2025, 6, 1, 12, 0, 0)]
    assert full and full[0].p50 == pytest.approx(0.0175)


def test_histogram_is_cumulative_and_dedupes(spark):
    rows = [req(1, 0, latency=0.003), req(2, 1, latency=0.3), req(2, 1, latency=0.3), req(3, 2, latency=None, status=500), req(4, 3, latency=12.0)]
    r = tm.latency_histogram(spark.createDataFrame(rows, REQ_SCHEMA)).collect()[0]
    assert r.latency_count == 3 and r.latency_sum == pytest.approx(12.303)
    assert r.bucket_counts[0] == 1 and r.bucket_counts[7] == 2 and r.bucket_counts[-1] == 3
    assert r.bucket_counts == sorted(r.bucket_counts)
    counts = tm.request_counts(spark.createDataFrame(rows, REQ_SCHEMA)).collect()[0]
    assert counts.requests == 4
    errors = tm.error_counts(spark.createDataFrame(rows, REQ_SCHEMA)).collect()
    assert [(e.endpoint, e.errors) for e in errors] == [("/predictions", 1)]


def test_sliding_windows_match_brute_force(spark):
    rows = []
    for i in range(200):
        rows.append(req(i, (i * 7919) % 900 + (i % 3) * 0.4, endpoint=["/a", "/b", "/A"][i % 3], status=[200, 404, 500, 200][i % 4], latency=(i % 17) / 10))
    rows.append(rows[5])  # a re-sent line
    got = {(r.endpoint, r.window_start): (r.req_rate, r.err_rate) for r in tm.request_error_rates(spark.createDataFrame(rows, REQ_SCHEMA)).collect()}
    want = defaultdict(lambda: [0, 0])
    for i, t, _, _, ep, _, status, _, _ in {r[0]: r for r in rows}.values():
        epoch = int(t.timestamp())
        for k in range(12):
            start = (epoch // 5) * 5 - 5 * k
            w = want[(ep, dt.datetime.fromtimestamp(start, UTC).replace(tzinfo=None))]
            w[0] += 1
            w[1] += status >= 400
    assert set(got) == set(want)
    for key, (n, e) in want.items():
        assert got[key] == (pytest.approx(n / 60), pytest.approx(e / 60))


def test_quantile_edges(spark):
    from pyspark.sql import functions as F

    counts = spark.createDataFrame([([0] * 14 + [4], 4), ([0] * 15, 0), ([4] * 15, 4)], "c array<bigint>, n bigint")
    out = counts.select(*tm.quantile_columns(F.col("c"), F.col("n"))).collect()
    assert out[0].p99 == spec.LATENCY_INF_ANSWER  # everything above 10 s
    assert out[1].p50 is None
    assert out[2].p50 == pytest.approx(0.0025)  # inside the first bucket, from 0


def test_approx_percentiles_rank_error(spark):
    rows = [req(i, i, endpoint="/x", latency=float(i % 1000) / 100) for i in range(5000)]
    r = tm.latency_percentiles_approx(spark.createDataFrame(rows, REQ_SCHEMA)).collect()[0]
    lat = sorted(float(i % 1000) / 100 for i in range(5000))
    n = len(lat)
    for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        below = sum(x < v for x in lat)
        at_or_below = sum(x <= v for x in lat)
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
    assert r.n == n and r.p50 <= r.p95 <= r.p99
