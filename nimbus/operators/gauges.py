"""The accuracy log as the dashboard shows it: latest gauges, history and colour bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.errors import mae_band, rmse_band


def _order():
    """Log order: evaluated_at, then eval_id."""
    return F.struct("evaluated_at", "eval_id")


def accuracy_bands(log: DataFrame) -> DataFrame:
    return log.select("eval_id", spec.KEY, mae_band(F.col("mae")).alias("mae_band"), rmse_band(F.col("rmse")).alias("rmse_band"))


def latest_gauges(log: DataFrame) -> DataFrame:
    """Per station: last non-null MAE and RMSE, and n, model and time of its last row.

    Rows are ordered by evaluated_at, then eval_id.  ``max_by`` ignores rows
    whose ordering is NULL, which is how NULL metrics are skipped.
    """
    return log.groupBy(spec.KEY).agg(
        F.max_by("mae", F.when(F.col("mae").isNotNull(), _order())).alias("mae"),
        F.max_by("rmse", F.when(F.col("rmse").isNotNull(), _order())).alias("rmse"),
        F.max_by("n", _order()).alias("n"),
        F.max_by("model_id", _order()).alias("model_id"),
        F.max("evaluated_at").alias("as_of"),
    )


def gauge_bands(log: DataFrame) -> DataFrame:
    g = latest_gauges(log)
    return g.select(spec.KEY, "mae", "rmse", mae_band(F.col("mae")).alias("mae_band"), rmse_band(F.col("rmse")).alias("rmse_band"))


def accuracy_history(log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """MAE and RMSE in force at the end of each day, per station.

    An as-of join written as a union and one window: each station gets a
    marker row at midnight after every day, sorted before log rows of the
    same instant; the last non-null metric up to a marker is the value in
    force that day.  The day grid is generated per station, not joined.
    """
    metrics = log.select(
        spec.KEY,
        F.col("evaluated_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("eval_id").alias("_id"),
        "mae",
        "rmse",
        F.lit(None).cast("date").alias("day"),
    )
    markers = (
        log.select(spec.KEY)
        .distinct()
        .select(spec.KEY, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
        .select(
            spec.KEY,
            F.date_add("day", 1).cast("timestamp_ntz").alias("_t"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("bigint").alias("_id"),
            F.lit(None).cast("double").alias("mae"),
            F.lit(None).cast("double").alias("rmse"),
            "day",
        )
    )
    w = Window.partitionBy(spec.KEY).orderBy("_t", "_kind", "_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        metrics.unionByName(markers)
        .select(
            spec.KEY,
            "day",
            "_kind",
            F.last("mae", ignorenulls=True).over(w).alias("mae"),
            F.last("rmse", ignorenulls=True).over(w).alias("rmse"),
        )
        .where(F.col("_kind") == 0)
        .select(spec.KEY, "day", "mae", "rmse")
    )


# Oracle SQL (DuckDB).
_BAND = "CASE WHEN {m} IS NULL THEN NULL WHEN {m} >= {r} THEN 'red' WHEN {m} >= {y} THEN 'yellow' ELSE 'green' END"

ACCURACY_BANDS_SQL = f"""
SELECT eval_id, station_id,
  {_BAND.format(m='mae', y=1.0, r=2.0)} AS mae_band,
  {_BAND.format(m='rmse', y=1.5, r=2.5)} AS rmse_band
FROM accuracy_log
"""

LATEST_GAUGES_SQL = """
SELECT station_id,
  arg_max(mae, (evaluated_at, eval_id)) FILTER (WHERE mae IS NOT NULL) AS mae,
  arg_max(rmse, (evaluated_at, eval_id)) FILTER (WHERE rmse IS NOT NULL) AS rmse,
  arg_max(n, (evaluated_at, eval_id)) AS n,
  arg_max(model_id, (evaluated_at, eval_id)) AS model_id,
  max(evaluated_at) AS as_of
FROM accuracy_log GROUP BY station_id
"""

GAUGE_BANDS_SQL = f"""
SELECT station_id, mae, rmse,
  {_BAND.format(m='mae', y=1.0, r=2.0)} AS mae_band,
  {_BAND.format(m='rmse', y=1.5, r=2.5)} AS rmse_band
FROM ({LATEST_GAUGES_SQL})
"""

ACCURACY_HISTORY_SQL = """
WITH days AS (
  SELECT s.station_id, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT station_id FROM accuracy_log) s,
       generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) g(d)
)
SELECT d.station_id, d.day,
  (SELECT arg_max(l.mae, (l.evaluated_at, l.eval_id)) FROM accuracy_log l
    WHERE l.station_id = d.station_id AND l.mae IS NOT NULL AND l.evaluated_at < d.day + INTERVAL 1 DAY) AS mae,
  (SELECT arg_max(l.rmse, (l.evaluated_at, l.eval_id)) FROM accuracy_log l
    WHERE l.station_id = d.station_id AND l.rmse IS NOT NULL AND l.evaluated_at < d.day + INTERVAL 1 DAY) AS rmse
FROM days d
"""
