"""The append-only forecast log: latest predictions, time filters and the join with observations."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.timefmt import to_text
from nimbus.operators.series import distinct_rows


def latest_predictions(preds: DataFrame) -> DataFrame:
    """The last-written row per (station_id, target_ts): highest prediction_id wins.

    ``max_by`` is a partial aggregate, so a target forecast many times is
    pre-reduced on the map side before the shuffle.
    """
    return (
        preds.groupBy(spec.KEY, "target_ts")
        .agg(F.max_by(F.struct("prediction", "model_id"), F.col("prediction_id")).alias("_w"))
        .select(spec.KEY, "target_ts", F.col("_w.prediction").alias("prediction"), F.col("_w.model_id").alias("model_id"))
    )


_PREFIX_FORMS = [
    (re.compile(r"^\d{4}$"), "%Y", "year"),
    (re.compile(r"^\d{4}-\d{2}$"), "%Y-%m", "month"),
    (re.compile(r"^\d{4}-\d{2}-\d{2}$"), "%Y-%m-%d", "day"),
    (re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}$"), "%Y-%m-%d %H", "hour"),
]


def _prefix_range(prefix: str) -> tuple[dt.datetime, dt.datetime] | None:
    """The half-open time range a well-formed year/month/day/hour prefix denotes."""
    for pattern, fmt, unit in _PREFIX_FORMS:
        if pattern.match(prefix):
            try:
                lo = dt.datetime.strptime(prefix, fmt)
            except ValueError:
                return None
            if unit == "year":
                hi = lo.replace(year=lo.year + 1)
            elif unit == "month":
                hi = lo.replace(year=lo.year + (lo.month == 12), month=lo.month % 12 + 1)
            elif unit == "day":
                hi = lo + dt.timedelta(days=1)
            else:
                hi = lo + dt.timedelta(hours=1)
            return lo, hi
    return None


def prefix_condition(ts: Column, prefix: str | None) -> Column:
    """``ts`` written as text matches ``prefix`` followed by anything.

    '%' and '_' keep their LIKE meaning.  A well-formed prefix also yields an
    equivalent time range, which reaches the Parquet scan as a pushed filter.
    """
    if not prefix:
        return F.lit(True)
    cond = to_text(ts).like(prefix + "%")
    rng = _prefix_range(prefix)
    if rng:
        cond = (ts >= F.lit(rng[0])) & (ts < F.lit(rng[1])) & cond
    return cond


def date_prefix_filter(preds: DataFrame, prefix: str | None) -> DataFrame:
    return preds.where(prefix_condition(F.col("target_ts"), prefix)).select("prediction_id", spec.KEY, "target_ts")


_DATE_ONLY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_FULL = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _parse_bound(text: str) -> tuple[dt.datetime, bool] | None:
    """A bound text as a time, and whether it was date-only."""
    try:
        if _DATE_ONLY.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d"), True
        if _FULL.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False
    except ValueError:
        return None
    return None


def between_texts(ts: Column, lo: str | None, hi: str | None) -> Column:
    """``ts`` written 'YYYY-MM-DD HH:MM:SS' lies in [lo, hi] in text order.

    A date-only upper bound therefore excludes its whole day (the longer text
    sorts after it), while a full timestamp bound is inclusive.  Well-formed
    bounds are restated as time comparisons so they reach the scan.
    """
    text = to_text(ts)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (text >= F.lit(lo))
        b = _parse_bound(lo)
        if b:
            cond = cond & (ts >= F.lit(b[0]))
    if hi is not None:
        cond = cond & (text <= F.lit(hi))
        b = _parse_bound(hi)
        if b:
            cond = cond & (ts < F.lit(b[0] if b[1] else b[0] + dt.timedelta(seconds=1)))
    return cond


def period_filter(obs: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Distinct store rows with ts between two bound texts; the value is named ``actual``."""
    return (
        distinct_rows(obs.where(between_texts(F.col(spec.TS), lo, hi)))
        .select(spec.KEY, spec.TS, F.col(spec.VALUE).alias("actual"))
    )


def observed_vs_predicted(obs: DataFrame, preds: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Stored observations matched with the latest prediction for the same station and time.

    The period filter applies to both sides before the aggregation and the
    join; on the prediction side it filters a grouping key, so it is safe to
    apply before choosing the latest row.
    """
    actual = period_filter(obs, lo, hi)
    latest = latest_predictions(preds.where(between_texts(F.col("target_ts"), lo, hi)))
    return actual.join(
        latest.withColumnRenamed("target_ts", spec.TS).select(spec.KEY, spec.TS, "prediction"),
        [spec.KEY, spec.TS],
        "inner",
    )


# Oracle SQL (DuckDB).
LATEST_PREDICTIONS_SQL = """
SELECT station_id, target_ts, arg_max(prediction, prediction_id) AS prediction,
       arg_max(model_id, prediction_id) AS model_id
FROM predictions GROUP BY station_id, target_ts
"""

LATEST_PREDICTIONS_NULLSAFE_SQL = """
SELECT p.station_id, p.target_ts, p.prediction, p.model_id FROM predictions p
JOIN (SELECT station_id, target_ts, max(prediction_id) AS mid FROM predictions GROUP BY 1, 2) m
  ON p.prediction_id = m.mid
"""


def date_prefix_filter_sql(prefix: str) -> str:
    p = prefix.replace("'", "''")
    return f"""
SELECT prediction_id, station_id, target_ts FROM predictions
WHERE strftime(target_ts, '%Y-%m-%d %H:%M:%S') LIKE '{p}' || '%'
"""


def period_filter_sql(lo: str, hi: str) -> str:
    return f"""
SELECT DISTINCT station_id, ts, value AS actual FROM observations
WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') BETWEEN '{lo}' AND '{hi}'
"""


def observed_vs_predicted_sql(lo: str | None, hi: str | None) -> str:
    obs_where = pred_where = ""
    if lo is not None and hi is not None:
        obs_where = f"WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') BETWEEN '{lo}' AND '{hi}'"
        pred_where = f"WHERE strftime(target_ts, '%Y-%m-%d %H:%M:%S') BETWEEN '{lo}' AND '{hi}'"
    return f"""
SELECT o.station_id, o.ts, o.actual, l.prediction FROM
  (SELECT DISTINCT station_id, ts, value AS actual FROM observations {obs_where}) o
JOIN (
  SELECT p.station_id, p.target_ts, p.prediction FROM predictions p
  JOIN (SELECT station_id, target_ts, max(prediction_id) AS mid FROM predictions {pred_where} GROUP BY 1, 2) m
    ON p.prediction_id = m.mid
) l ON o.station_id = l.station_id AND o.ts = l.target_ts
"""


def serve_predictions_sql(prefix: str) -> str:
    p = prefix.replace("'", "''")
    return f"""
SELECT station_id, target_ts, prediction, model_id FROM ({LATEST_PREDICTIONS_NULLSAFE_SQL})
WHERE strftime(target_ts, '%Y-%m-%d %H:%M:%S') LIKE '{p}' || '%'
"""
