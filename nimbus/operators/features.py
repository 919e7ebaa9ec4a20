"""Calendar, lag and rolling features without leaking future values.

All window features share one specification, ordered by time, so Catalyst
evaluates them in a single sort and window pass.  Features of stored rows run
per station and time block; each block carries the 8 rows before it, which is
as far back as any feature looks, so blocks give the same values as whole
stations.  The training series is regular and runs over whole stations.
Lags count rows, not time: after a gap the 8-row lag lies further back.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.calendar import cycles
from nimbus.functions.timefmt import hours_after
from nimbus.operators.series import block_window, distinct_rows, over_blocks, recent_history, station_window


def lag_columns(value: Column | None = None, window: Window | None = None) -> dict[str, Column]:
    value = F.col(spec.VALUE) if value is None else value
    w = block_window() if window is None else window
    return {f"lag_{k}": F.lag(value, k).over(w) for k in spec.LAGS}


def rolling_columns(value: Column | None = None, rows: int = spec.ROLL_ROWS, window: Window | None = None) -> dict[str, Column]:
    """Mean and sample deviation of the ``rows`` previous values, NULL unless all are present."""
    value = F.col(spec.VALUE) if value is None else value
    frame = (block_window() if window is None else window).rowsBetween(-rows, -1)
    complete = F.count(value).over(frame) == F.lit(rows)
    return {
        f"roll_mean_{rows}": F.when(complete, F.avg(value).over(frame)),
        f"roll_std_{rows}": F.when(complete, F.stddev_samp(value).over(frame)),
    }


def trend_column(value: Column | None = None, window: Window | None = None) -> Column:
    value = F.col(spec.VALUE) if value is None else value
    w = block_window() if window is None else window
    return F.lag(value, 1).over(w) - F.lag(value, 2).over(w)


def feature_columns(ts: Column | None = None, value: Column | None = None, window: Window | None = None) -> dict[str, Column]:
    """All 11 features by name, in model order.

    The window defaults to :func:`block_window`, for use with
    :func:`over_blocks`; pass ``station_window()`` to run over whole stations.
    """
    ts = F.col(spec.TS) if ts is None else ts
    cols = {
        **cycles(ts),
        **lag_columns(value, window),
        **rolling_columns(value, window=window),
        "trend_1": trend_column(value, window),
    }
    return {name: cols[name] for name in spec.FEATURES}


def lag_features(obs: DataFrame) -> DataFrame:
    return over_blocks(distinct_rows(obs), lag_columns()).drop(spec.VALUE)


def rolling_mean(obs: DataFrame) -> DataFrame:
    return over_blocks(distinct_rows(obs), {"roll_mean_8": rolling_columns()["roll_mean_8"]}).drop(spec.VALUE)


def rolling_std(obs: DataFrame) -> DataFrame:
    return over_blocks(distinct_rows(obs), {"roll_std_8": rolling_columns()["roll_std_8"]}).drop(spec.VALUE)


def trend(obs: DataFrame) -> DataFrame:
    return over_blocks(distinct_rows(obs), {"trend_1": trend_column()}).drop(spec.VALUE)


def hour_cycle(obs: DataFrame) -> DataFrame:
    c = cycles(F.col(spec.TS))
    return distinct_rows(obs).select(spec.KEY, spec.TS, c["hour_sin"].alias("hour_sin"), c["hour_cos"].alias("hour_cos"))


def year_cycle(obs: DataFrame) -> DataFrame:
    c = cycles(F.col(spec.TS))
    return distinct_rows(obs).select(spec.KEY, spec.TS, c["year_sin"].alias("year_sin"), c["year_cos"].alias("year_cos"))


def feature_table(series: DataFrame) -> DataFrame:
    """Label and 11 features for every complete row of each station's series.

    ``series`` holds one row per (station_id, ts), NULL values kept as rows so
    that they still occupy their place in the lag order.  Rows whose label or
    any feature is NULL are dropped, so each station's first 8 rows vanish.

    The windows take whole stations: with a row every 3 hours even a century of
    one station is under 300,000 rows, and blocks would read all rows twice.
    Only lags are windowed.  Rows kept have all 8 previous values, so the rolling
    features are plain arithmetic over these, and later columns are added to
    kept rows alone.
    """
    previous = [f"_lag_{k}" for k in range(spec.ROLL_ROWS, 0, -1)]
    lags = {name: F.lag(spec.VALUE, k).over(station_window()) for k, name in zip(range(spec.ROLL_ROWS, 0, -1), previous)}
    rows = series.select(spec.KEY, spec.TS, spec.VALUE).withColumns(lags).dropna(subset=[spec.VALUE, *previous])
    total = lambda terms: reduce(add, terms)
    rows = rows.withColumn("roll_mean_8", total(F.col(p) for p in previous) / spec.ROLL_ROWS)
    missed = [F.col(p) - F.col("roll_mean_8") for p in previous]
    features = {
        **cycles(F.col(spec.TS)),
        **{f"lag_{k}": F.col(f"_lag_{k}") for k in spec.LAGS},
        "roll_mean_8": F.col("roll_mean_8"),
        "roll_std_8": F.sqrt(total(m * m for m in missed) / (spec.ROLL_ROWS - 1)),
        "trend_1": F.col("_lag_1") - F.col("_lag_2"),
    }
    out = rows.select(spec.KEY, spec.TS, spec.VALUE, *[features[n].alias(n) for n in spec.FEATURES])
    return out.dropna(subset=list(spec.FEATURES))


def feature_projection(features: DataFrame) -> DataFrame:
    """Label and the features as one array in model order."""
    return features.select(
        spec.KEY, spec.TS, F.col(spec.VALUE).alias("label"), F.array(*[F.col(c) for c in spec.FEATURES]).alias("features")
    )


def next_step_features(obs: DataFrame, rows: int = spec.ROLL_ROWS, step_hours: int = spec.STEP_HOURS) -> DataFrame:
    """Features of the time one step after each station's newest row.

    Built from the station's ``rows`` newest rows r1 (newest) .. r8: lag_k is
    the value of r_k; the rolling mean and deviation skip NULL values, the
    deviation being NULL below two values.  Stations with fewer than
    ``rows`` rows give no row.
    """
    recent = recent_history(obs, rows)
    lags = {f"lag_{k}": F.max(F.when(F.col("rank") == k, F.col(spec.VALUE))) for k in spec.LAGS}
    state = (
        recent.groupBy(spec.KEY)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(spec.TS).alias("_last_ts"),
            *[c.alias(n) for n, c in lags.items()],
            F.avg(spec.VALUE).alias("roll_mean_8"),
            F.stddev_samp(spec.VALUE).alias("roll_std_8"),
        )
        .where(F.col("_rows") >= rows)
        .withColumn("target_ts", hours_after(F.col("_last_ts"), step_hours))
    )
    cyc = cycles(F.col("target_ts"))
    return state.select(
        spec.KEY,
        "target_ts",
        *[cyc[n].alias(n) for n in ("hour_sin", "hour_cos", "year_sin", "year_cos")],
        "lag_1",
        "lag_2",
        "lag_3",
        "lag_8",
        "roll_mean_8",
        "roll_std_8",
        (F.col("lag_1") - F.col("lag_2")).alias("trend_1"),
    )


# Oracle SQL (DuckDB).
_DISTINCT = "(SELECT DISTINCT station_id, ts, value FROM observations)"
_W = "OVER (PARTITION BY station_id ORDER BY ts)"
_F8 = "OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"

LAG_FEATURES_SQL = f"""
SELECT station_id, ts,
  lag(value, 1) {_W} AS lag_1, lag(value, 2) {_W} AS lag_2,
  lag(value, 3) {_W} AS lag_3, lag(value, 8) {_W} AS lag_8
FROM {_DISTINCT}
"""

ROLLING_MEAN_SQL = f"""
SELECT station_id, ts,
  CASE WHEN count(value) {_F8} = 8 THEN avg(value) {_F8} END AS roll_mean_8
FROM {_DISTINCT}
"""

ROLLING_STD_SQL = f"""
SELECT station_id, ts,
  CASE WHEN count(value) {_F8} = 8 THEN stddev_samp(value) {_F8} END AS roll_std_8
FROM {_DISTINCT}
"""

TREND_SQL = f"""
SELECT station_id, ts, lag(value, 1) {_W} - lag(value, 2) {_W} AS trend_1 FROM {_DISTINCT}
"""

HOUR_CYCLE_SQL = f"""
SELECT station_id, ts, sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos
FROM {_DISTINCT}
"""

YEAR_CYCLE_SQL = f"""
SELECT station_id, ts, sin(2 * pi() * dayofyear(ts) / 365.25) AS year_sin, cos(2 * pi() * dayofyear(ts) / 365.25) AS year_cos
FROM {_DISTINCT}
"""

NEXT_STEP_FEATURES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) AS rk FROM {_DISTINCT}
), s AS (
  SELECT station_id, count(*) AS cnt, max(ts) AS last_ts,
    max(value) FILTER (WHERE rk = 1) AS lag_1, max(value) FILTER (WHERE rk = 2) AS lag_2,
    max(value) FILTER (WHERE rk = 3) AS lag_3, max(value) FILTER (WHERE rk = 8) AS lag_8,
    avg(value) AS roll_mean_8, stddev_samp(value) AS roll_std_8
  FROM r WHERE rk <= 8 GROUP BY station_id
)
SELECT station_id, last_ts + INTERVAL 3 HOUR AS target_ts,
  sin(2 * pi() * hour(last_ts + INTERVAL 3 HOUR) / 24) AS hour_sin,
  cos(2 * pi() * hour(last_ts + INTERVAL 3 HOUR) / 24) AS hour_cos,
  sin(2 * pi() * dayofyear(last_ts + INTERVAL 3 HOUR) / 365.25) AS year_sin,
  cos(2 * pi() * dayofyear(last_ts + INTERVAL 3 HOUR) / 365.25) AS year_cos,
  lag_1, lag_2, lag_3, lag_8, roll_mean_8, roll_std_8, lag_1 - lag_2 AS trend_1
FROM s WHERE cnt >= 8
"""
