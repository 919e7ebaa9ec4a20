"""The training series and its feature rows, from history files plus the store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nimbus import spec
from nimbus.operators import drift
from nimbus.operators.features import feature_table
from nimbus.operators.resample import resample_mean
from nimbus.operators.series import chronological_split, extend_history
from nimbus.sources.history_csv import csv_history_scan
from nimbus.workspace import join


def history_buckets(lines: DataFrame) -> DataFrame:
    """3-hour means of every station's history files."""
    return resample_mean(csv_history_scan(lines))


def training_series(lines: DataFrame, obs: DataFrame) -> DataFrame:
    """History buckets followed by the newer stored observations, per station."""
    return extend_history(history_buckets(lines), obs)


def training_features(lines: DataFrame, obs: DataFrame) -> DataFrame:
    """Label and features of every complete row of the training series."""
    return feature_table(training_series(lines, obs).drop("source"))


def split_features(lines: DataFrame, obs: DataFrame, train_cutoff=spec.TRAIN_CUTOFF, test_cutoff=spec.TEST_CUTOFF) -> DataFrame:
    """Feature rows labelled 'train' or 'test' by the chronological cutoffs."""
    return chronological_split(training_features(lines, obs), train_cutoff, test_cutoff)


def stored_series(lines: DataFrame, obs: DataFrame, path: str) -> DataFrame:
    """The training series, written once under ``path`` for jobs that read it several times."""
    training_series(lines, obs).write.mode("errorifexists").parquet(join(path, "series"))
    return lines.sparkSession.read.parquet(join(path, "series"))


def stored_features(series: DataFrame, path: str) -> DataFrame:
    """The feature rows of a training series, written once under ``path``."""
    feature_table(series).write.mode("errorifexists").parquet(join(path, "features"))
    return series.sparkSession.read.parquet(join(path, "features"))


def stored_split(lines: DataFrame, obs: DataFrame, path: str, train_cutoff=spec.TRAIN_CUTOFF, test_cutoff=spec.TEST_CUTOFF) -> DataFrame:
    """:func:`split_features` over feature rows written once under ``path``.

    The split reads the rows twice, to find each station's first test time and to
    label them; from stored rows the first of these needs two columns and no window.
    """
    return chronological_split(stored_features(training_series(lines, obs), path), train_cutoff, test_cutoff)


# Oracle SQL (DuckDB) of the training series, shared by the queries built on it.
HISTORY_BUCKETS_CTE = """
hl_clean AS (
  SELECT station_id, regexp_replace(line, '\\s+$', '') AS l FROM history_lines
), hl_data AS (
  SELECT station_id,
    TRY_CAST(replace(regexp_extract(l, '^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2})?),', 1), 'T', ' ') AS TIMESTAMP) AS ts,
    TRY_CAST(trim(regexp_extract(l, '^[^,]*,(.*)$', 1)) AS DOUBLE) AS v
  FROM hl_clean WHERE regexp_matches(l, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2})?,')
), hist AS (
  SELECT station_id, time_bucket(INTERVAL 3 HOUR, ts) AS ts, avg(v) AS value, count(v) AS n
  FROM hl_data WHERE ts IS NOT NULL AND v IS NOT NULL AND isfinite(v) GROUP BY 1, 2
), hist_end AS (
  SELECT station_id, max(ts) AS end_ts FROM hist GROUP BY 1
), after_hist AS (
  SELECT o.station_id, o.ts, o.value FROM (SELECT DISTINCT station_id, ts, value FROM observations) o
  LEFT JOIN hist_end e USING (station_id) WHERE e.end_ts IS NULL OR o.ts > e.end_ts
), series AS (
  SELECT station_id, ts, value, 'history' AS source FROM hist
  UNION ALL SELECT station_id, ts, value, 'store' AS source FROM after_hist
), feats AS (
  SELECT station_id, ts, value,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * dayofyear(ts) / 365.25) AS year_sin, cos(2 * pi() * dayofyear(ts) / 365.25) AS year_cos,
    lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3, lag(value, 8) OVER w AS lag_8,
    CASE WHEN count(value) OVER f = 8 THEN avg(value) OVER f END AS roll_mean_8,
    CASE WHEN count(value) OVER f = 8 THEN stddev_samp(value) OVER f END AS roll_std_8,
    lag(value, 1) OVER w - lag(value, 2) OVER w AS trend_1
  FROM series
  WINDOW w AS (PARTITION BY station_id ORDER BY ts),
         f AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
), feature_rows AS (
  SELECT * FROM feats WHERE value IS NOT NULL AND hour_sin IS NOT NULL AND hour_cos IS NOT NULL
    AND year_sin IS NOT NULL AND year_cos IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL
    AND lag_3 IS NOT NULL AND lag_8 IS NOT NULL AND roll_mean_8 IS NOT NULL AND roll_std_8 IS NOT NULL
    AND trend_1 IS NOT NULL
), split_rows AS (
  SELECT *, CASE WHEN ts <= TIMESTAMP '2023-12-31 23:00:00' THEN 'train'
                 WHEN ts >= TIMESTAMP '2024-12-31 23:00:00'
                  AND ts > min(ts) FILTER (WHERE ts >= TIMESTAMP '2024-12-31 23:00:00') OVER (PARTITION BY station_id)
                 THEN 'test' END AS split
  FROM feature_rows
)
"""

RESAMPLE_MEAN_SQL = f"WITH {HISTORY_BUCKETS_CTE} SELECT station_id, ts, value, n FROM hist"
ROWS_AFTER_HISTORY_SQL = f"WITH {HISTORY_BUCKETS_CTE} SELECT station_id, ts, value FROM after_hist"
EXTEND_HISTORY_SQL = f"WITH {HISTORY_BUCKETS_CTE} SELECT station_id, ts, value, source FROM series"
FEATURE_TABLE_SQL = f"""WITH {HISTORY_BUCKETS_CTE}
SELECT station_id, ts, value, hour_sin, hour_cos, year_sin, year_cos, lag_1, lag_2, lag_3, lag_8,
       roll_mean_8, roll_std_8, trend_1 FROM feature_rows"""
FEATURE_PROJECTION_SQL = f"""WITH {HISTORY_BUCKETS_CTE}
SELECT station_id, ts, value AS label,
  [hour_sin, hour_cos, year_sin, year_cos, lag_1, lag_2, lag_3, lag_8, roll_mean_8, roll_std_8, trend_1] AS features
FROM feature_rows"""
CHRONOLOGICAL_SPLIT_SQL = f"WITH {HISTORY_BUCKETS_CTE} SELECT station_id, ts, split FROM split_rows WHERE split IS NOT NULL"
PERSISTENCE_BASELINE_SQL = f"""WITH {HISTORY_BUCKETS_CTE}
SELECT count(*) AS n, avg(abs(value - lag_1)) AS mae, sqrt(avg(pow(value - lag_1, 2))) AS rmse,
       100 * avg(abs(value - lag_1) / greatest(abs(value), 2.220446049250313e-16)) AS mape
FROM split_rows WHERE split = 'test'"""
SERIES_COVERAGE_SQL = f"""WITH {HISTORY_BUCKETS_CTE}
SELECT station_id, part, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM (
  SELECT station_id, ts, 'history' AS part FROM hist
  UNION ALL SELECT station_id, ts, 'store' FROM after_hist
  UNION ALL SELECT station_id, ts, split FROM split_rows WHERE split IS NOT NULL
) GROUP BY station_id, part"""
OBSERVATION_INSERT_IGNORE_SQL = f"""WITH {HISTORY_BUCKETS_CTE}
SELECT h.station_id, h.ts, h.value FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.station_id = h.station_id AND o.ts = h.ts)"""
FEATURE_DRIFT_SQL = f"""WITH {HISTORY_BUCKETS_CTE}, long AS (
  SELECT split, CAST(month(ts) AS INTEGER) AS month, unnest({list(drift.COLUMNS)}) AS feature,
         round(unnest([{", ".join(drift.COLUMNS)}]), {drift.DECIMALS}) AS x FROM split_rows WHERE split IS NOT NULL
), shares AS (
  SELECT feature, month, x, count(*) FILTER (WHERE split = 'train') OVER upto AS a, count(*) FILTER (WHERE split = 'test') OVER upto AS b,
         count(*) FILTER (WHERE split = 'train') OVER w AS n_train, count(*) FILTER (WHERE split = 'test') OVER w AS n_test
  FROM long WINDOW w AS (PARTITION BY feature, month), upto AS (PARTITION BY feature, month ORDER BY x)
)
SELECT feature, month, n_train, n_test, max(abs(a / n_train - b / n_test)) AS drift
FROM shares WHERE n_train > 0 AND n_test > 0 GROUP BY 1, 2, 3, 4"""
