"""Request telemetry of the forecast API: counters, histograms, rates and quantiles.

Requests are deduplicated by request_id (re-sent log lines are identical
copies).  Endpoints are raw paths: case, trailing slashes and spaces kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus import spec


def unique_requests(requests: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per request: ``endpoint``, any extra ``keys``, ``status``, ``latency_s``.

    Re-sent lines are identical copies, so grouping by the output keys plus
    request_id deduplicates them.  The grouping is a hash aggregate that
    combines copies on the map side, and even a dominant endpoint spreads
    over many reducers because request_id is part of the shuffle key.
    """
    return (
        requests.groupBy("endpoint", *keys, "request_id")
        .agg(F.max("status").alias("status"), F.max("latency_s").alias("latency_s"))
        .drop("request_id")
    )


def is_error(status: Column | None = None) -> Column:
    return (F.col("status") if status is None else status) >= 400


def request_counts(requests: DataFrame) -> DataFrame:
    return unique_requests(requests).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))


def error_counts(requests: DataFrame) -> DataFrame:
    return unique_requests(requests).where(is_error()).groupBy("endpoint").agg(F.count(F.lit(1)).alias("errors"))


def bucket_count_columns(latency: Column | None = None) -> list[Column]:
    """Cumulative bucket counts: requests with non-null latency at or below each bound."""
    latency = F.col("latency_s") if latency is None else latency
    return [F.count_if(latency <= F.lit(b)) for b in spec.LATENCY_BOUNDS]


def histogram_aggs(latency: Column | None = None) -> list[Column]:
    latency = F.col("latency_s") if latency is None else latency
    return [
        F.array(*bucket_count_columns(latency)).alias("bucket_counts"),
        F.coalesce(F.sum(latency), F.lit(0.0)).alias("latency_sum"),
        F.count(latency).alias("latency_count"),
    ]


def latency_histogram(requests: DataFrame) -> DataFrame:
    return unique_requests(requests).groupBy("endpoint").agg(*histogram_aggs())


def histogram_quantile(q: float, counts: Column, n: Column) -> Column:
    """Quantile ``q`` interpolated linearly inside the first bucket reaching q*n.

    ``counts`` are the cumulative counts at the default bounds; the lowest
    bucket starts at 0 and the +Inf bucket answers 10.  NULL when n is 0.
    """
    bounds = F.array(*[F.lit(b) for b in spec.LATENCY_BOUNDS])
    r = F.lit(q) * n
    idx = F.array_position(F.transform(counts, lambda c: c >= r), True).cast("int")
    upper = F.element_at(bounds, idx)
    lower = F.when(idx > 1, F.element_at(bounds, F.greatest(idx - 1, F.lit(1)))).otherwise(F.lit(0.0))
    c_hi = F.element_at(counts, idx).cast("double")
    c_lo = F.when(idx > 1, F.element_at(counts, F.greatest(idx - 1, F.lit(1)))).otherwise(F.lit(0)).cast("double")
    interp = lower + (upper - lower) * F.try_divide(r - c_lo, c_hi - c_lo)
    return (
        F.when((n == 0) | (idx == 0), F.lit(None).cast("double"))
        .when(idx == F.lit(len(spec.LATENCY_BOUNDS)), F.lit(spec.LATENCY_INF_ANSWER))
        .otherwise(interp)
    )


def quantile_columns(counts: Column, n: Column) -> list[Column]:
    return [histogram_quantile(q, counts, n).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))]


def slot_start(ts: Column, slide: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / slide) * slide)


def slot_counts(unique: DataFrame) -> DataFrame:
    """Per endpoint and ``slot``: requests, errors, latency count and bucket counts."""
    lat = F.col("latency_s")
    return unique.groupBy("endpoint", "slot").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.count(lat).alias("latency_count"),
        *[c.alias(f"_c{i}") for i, c in enumerate(bucket_count_columns(lat))],
    )


def window_aggregates(slots: DataFrame, window_seconds: int = spec.RATE_WINDOW_SECONDS, slide_seconds: int = spec.RATE_SLIDE_SECONDS) -> DataFrame:
    """Add up slide-wide slots into the ``window / slide`` windows that contain them.

    A slot may come in several rows, each with a part of its counts.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window must be a whole number of slides")
    offsets = F.sequence(F.lit(0), F.lit(window_seconds // slide_seconds - 1))
    expanded = slots.select(
        "*",
        F.explode(F.transform(offsets, lambda k: F.col("slot") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), k * slide_seconds))).alias("window_start"),
    )
    n_bounds = len(spec.LATENCY_BOUNDS)
    return expanded.groupBy("endpoint", "window_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("latency_count").alias("latency_count"),
        F.array(*[F.sum(f"_c{i}") for i in range(n_bounds)]).alias("bucket_counts"),
    )


def sliding_window_aggregates(
    requests: DataFrame, window_seconds: int = spec.RATE_WINDOW_SECONDS, slide_seconds: int = spec.RATE_SLIDE_SECONDS
) -> DataFrame:
    """Per endpoint and sliding window: requests, errors, latency count and bucket counts.

    Requests are first reduced to one row per endpoint and slide-wide slot
    (every window is a union of whole slots); only those slot rows are then
    copied into the windows that contain them.  Raw rows are never
    multiplied, and both aggregations combine on the map side.
    """
    slots = slot_counts(unique_requests(requests, slot_start(F.col("ts"), slide_seconds).alias("slot")))
    return window_aggregates(slots, window_seconds, slide_seconds)


def request_error_rates(requests: DataFrame, window_seconds: int = spec.RATE_WINDOW_SECONDS, slide_seconds: int = spec.RATE_SLIDE_SECONDS) -> DataFrame:
    agg = sliding_window_aggregates(requests, window_seconds, slide_seconds)
    return agg.select(
        "endpoint",
        "window_start",
        (F.col("requests") / F.lit(float(window_seconds))).alias("req_rate"),
        (F.col("errors") / F.lit(float(window_seconds))).alias("err_rate"),
    )


def latency_quantiles(requests: DataFrame, window_seconds: int = spec.RATE_WINDOW_SECONDS, slide_seconds: int = spec.RATE_SLIDE_SECONDS) -> DataFrame:
    agg = sliding_window_aggregates(requests, window_seconds, slide_seconds)
    return agg.select("endpoint", "window_start", *quantile_columns(F.col("bucket_counts"), F.col("latency_count")))


def window_rates(windows: DataFrame, window_seconds: int = spec.RATE_WINDOW_SECONDS) -> DataFrame:
    """Rates and latency quantiles of each endpoint and sliding window from its counts."""
    return windows.select(
        "endpoint",
        "window_start",
        (F.col("requests") / F.lit(float(window_seconds))).alias("req_rate"),
        (F.col("errors") / F.lit(float(window_seconds))).alias("err_rate"),
        *quantile_columns(F.col("bucket_counts"), F.col("latency_count")),
    )


def latency_percentiles_approx(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 per endpoint with rank error at most 1/accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per endpoint, so
    a dominant endpoint is summarised on every map task before the shuffle.
    An endpoint without any latency has n = 0 and null answers.
    """
    lat = F.col("latency_s")
    return (
        unique_requests(requests)
        .groupBy("endpoint")
        .agg(F.count(lat).alias("n"), F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("_q"))
        .select("endpoint", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


# Oracle SQL (DuckDB).
_UNIQUE = "(SELECT DISTINCT ON (request_id) * FROM requests)"
_BOUNDS = ", ".join(repr(b) for b in spec.LATENCY_BOUNDS[:-1])

REQUEST_COUNTS_SQL = f"SELECT endpoint, count(*) AS requests FROM {_UNIQUE} GROUP BY endpoint"

ERROR_COUNTS_SQL = f"SELECT endpoint, count(*) AS errors FROM {_UNIQUE} WHERE status >= 400 GROUP BY endpoint"

_BUCKET_SQL = ", ".join(f"count(*) FILTER (WHERE latency_s <= {b})" for b in spec.LATENCY_BOUNDS[:-1])

LATENCY_HISTOGRAM_SQL = f"""
SELECT endpoint,
  [{_BUCKET_SQL}, count(latency_s)] AS bucket_counts,
  coalesce(sum(latency_s), 0.0) AS latency_sum, count(latency_s) AS latency_count
FROM {_UNIQUE} GROUP BY endpoint
"""

_WINDOWED = f"""
SELECT endpoint, status, latency_s,
  to_timestamp(floor(epoch(ts) / 5) * 5 - k * 5) AS window_start
FROM {_UNIQUE}, (SELECT unnest(range(12)) AS k)
"""

REQUEST_ERROR_RATES_SQL = f"""
SELECT endpoint, window_start, count(*) / 60.0 AS req_rate, count(*) FILTER (WHERE status >= 400) / 60.0 AS err_rate
FROM ({_WINDOWED}) GROUP BY endpoint, window_start
"""

_WINDOW_HIST = f"""
SELECT endpoint, window_start, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
  count(latency_s) AS n, [{_BUCKET_SQL}, count(latency_s)] AS c
FROM ({_WINDOWED}) GROUP BY endpoint, window_start
"""


def _quantile_sql(q: float) -> str:
    bounds = "[" + ", ".join(repr(b) for b in spec.LATENCY_BOUNDS[:-1]) + ", 'Infinity'::DOUBLE]"
    r = f"({q} * n)"
    idx = f"list_position(list_transform(c, lambda x: x >= {r}), true)"
    lo = f"CASE WHEN {idx} > 1 THEN {bounds}[{idx} - 1] ELSE 0.0 END"
    clo = f"CASE WHEN {idx} > 1 THEN c[{idx} - 1] ELSE 0 END"
    return (
        f"CASE WHEN n = 0 THEN NULL WHEN {idx} = {len(spec.LATENCY_BOUNDS)} THEN {spec.LATENCY_INF_ANSWER} "
        f"ELSE {lo} + ({bounds}[{idx}] - {lo}) * ({r} - {clo}) / (c[{idx}] - {clo}) END"
    )


LATENCY_QUANTILES_SQL = f"""
SELECT endpoint, window_start, {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95, {_quantile_sql(0.99)} AS p99
FROM ({_WINDOW_HIST})
"""

TELEMETRY_COUNTERS_SQL = f"""
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
  [{_BUCKET_SQL}, count(latency_s)] AS bucket_counts,
  coalesce(sum(latency_s), 0.0) AS latency_sum, count(latency_s) AS latency_count
FROM {_UNIQUE} GROUP BY endpoint
"""

REQUEST_RATES_SQL = f"""
SELECT endpoint, window_start, requests / 60.0 AS req_rate, errors / 60.0 AS err_rate,
  {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95, {_quantile_sql(0.99)} AS p99
FROM ({_WINDOW_HIST})
"""
