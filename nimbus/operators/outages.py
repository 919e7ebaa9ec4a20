"""Times at which a station had no current forecast to serve, and who asked meanwhile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus import spec

ENDPOINT = "/predictions"


def _clock(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def uncovered_spans(stations: DataFrame, preds: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Longest spans of [lo, hi) in which no forecast covers a station: station_id, start_ts, end_ts.

    A forecast covers its station from its issue or its target time, whichever
    is later, to the end of the target's 3-hour step.  Forecasts that begin at
    the same time are first reduced to the one that reaches furthest.
    """
    first, last = _clock(lo), _clock(hi)
    begin = F.greatest("issued_at", "target_ts", first)
    end = F.least(F.col("target_ts") + F.make_dt_interval(hours=F.lit(spec.STEP_HOURS)), last)
    complete = F.col("issued_at").isNotNull() & F.col("target_ts").isNotNull() & F.col("prediction").isNotNull()
    ids = stations.select(spec.KEY).where(F.col(spec.KEY).isNotNull()).distinct()
    covered = preds.where(complete).select(spec.KEY, begin.alias("begin"), end.alias("end")).where("begin < end")
    covered = covered.groupBy(spec.KEY, "begin").agg(F.max("end").alias("end")).join(ids, spec.KEY, "left_semi")
    # An empty span at each end of the period brings in stations without forecasts.
    edges = ids.select(spec.KEY, F.explode(F.array(first, last)).alias("begin")).withColumn("end", F.col("begin"))
    before = Window.partitionBy(spec.KEY).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = covered.union(edges).withColumn("start_ts", F.max("end").over(before))
    return spans.where("start_ts < begin").select(spec.KEY, "start_ts", F.col("begin").alias("end_ts"))


def _utc(ts: Column) -> Column:
    """The UTC wall clock of an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    return _clock(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def requests_before(requests: DataFrame, instants: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """For each distinct ``at`` of ``instants`` in [lo, hi], the requests of [lo, at): at, asked.

    Whole minutes are added up over one row a minute, a number that the period
    fixes; single requests only meet the instants within their own minute.
    """
    minute = lambda c: F.date_trunc("minute", c).cast("timestamp_ntz")
    asked = requests.where((F.col("endpoint") == ENDPOINT) & F.col("request_id").isNotNull()).select("request_id", _utc(F.col("ts")).alias("ts"))
    asked = asked.where((F.col("ts") >= _clock(lo)) & (F.col("ts") < _clock(hi)))
    asked = asked.distinct().groupBy("ts").agg(F.count(F.lit(1)).alias("n")).withColumn("minute", minute("ts"))
    at = instants.select("at").distinct().withColumn("minute", minute("at"))
    per_minute = asked.groupBy("minute").agg(F.sum("n").alias("n")).union(at.select("minute", F.lit(0).cast("bigint")))
    per_minute = per_minute.groupBy("minute").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    whole = per_minute.select("minute", F.coalesce(earlier, F.lit(0)).alias("whole"))
    part = asked.join(at, "minute").where("ts < at").groupBy("at").agg(F.sum("n").alias("part"))
    return at.join(whole, "minute").join(part, "at", "left").select("at", (F.col("whole") + F.coalesce("part", F.lit(0))).alias("asked"))


def forecast_outages(stations: DataFrame, preds: DataFrame, requests: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Every station's outages in [lo, hi) with the forecast requests that came in during each.

    A request concerns all stations, so it counts for each that is out at its time.
    """
    spans = uncovered_spans(stations, preds, lo, hi)
    instants = spans.select(F.explode(F.array("start_ts", "end_ts")).alias("at"))
    asked = requests_before(requests, instants, lo, hi)
    edge = lambda name: asked.select(F.col("at").alias(f"{name}_ts"), F.col("asked").alias(f"_{name}"))
    return spans.join(edge("start"), "start_ts").join(edge("end"), "end_ts").select(
        spec.KEY, "start_ts", "end_ts", (F.col("_end") - F.col("_start")).alias("requests")
    )


def forecast_outages_sql(lo: dt.datetime, hi: dt.datetime) -> str:
    """Oracle SQL (DuckDB)."""
    return f"""
WITH covered AS (
  SELECT station_id, greatest(issued_at, target_ts) AS b, target_ts + INTERVAL 3 HOUR AS e
  FROM predictions WHERE prediction IS NOT NULL AND issued_at < target_ts + INTERVAL 3 HOUR
), edges AS (
  SELECT station_id, TIMESTAMP '{lo}' AS t FROM stations UNION SELECT station_id, TIMESTAMP '{hi}' FROM stations
  UNION SELECT station_id, b FROM covered WHERE b BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'
  UNION SELECT station_id, e FROM covered WHERE e BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'
), pieces AS (
  SELECT station_id, t AS a, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS z FROM edges
  WHERE station_id IN (SELECT station_id FROM stations)
), free AS (
  SELECT * FROM pieces p WHERE z IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.station_id = p.station_id AND c.b <= p.a AND c.e > p.a)
), marked AS (
  SELECT *, coalesce(a <> lag(z) OVER (PARTITION BY station_id ORDER BY a), true) AS begins FROM free
), runs AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY station_id ORDER BY a) AS run FROM marked
), spans AS (
  SELECT station_id, min(a) AS start_ts, max(z) AS end_ts FROM runs GROUP BY station_id, run
), asked AS (
  SELECT DISTINCT request_id, timezone('UTC', ts) AS ts FROM requests WHERE endpoint = '/predictions' AND request_id IS NOT NULL
)
SELECT station_id, start_ts, end_ts, count(request_id) AS requests
FROM spans LEFT JOIN asked ON ts >= start_ts AND ts < end_ts GROUP BY 1, 2, 3
"""
