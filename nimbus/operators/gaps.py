"""Holes in stored series and the downloads that fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.timefmt import date_text
from nimbus.sources.responses import HOURLY_VARIABLE

SLOTS = 24 // spec.STEP_HOURS


def incomplete_days(obs: DataFrame) -> DataFrame:
    """Stretches of days with missing grid times: station_id, first, last, missing.

    A stretch is one day, or all days between two stored ones.  Every stored
    day becomes one number whose bits are its grid times, so the densest station
    has a row per day, and a hole of years is a single row.
    """
    slot = (F.hour(spec.TS) / spec.STEP_HOURS).cast("int")
    on_grid = F.col(spec.TS) == F.date_trunc("day", spec.TS).cast("timestamp_ntz") + F.make_dt_interval(hours=slot * spec.STEP_HOURS)
    bit = F.when(on_grid, F.call_function("shiftleft", F.lit(1), slot)).otherwise(0)
    ends = [F.min(spec.TS).alias("lo"), F.max(spec.TS).alias("hi")]
    days = obs.groupBy(spec.KEY, F.to_date(spec.TS).alias("day")).agg(F.bit_or(bit).alias("stored"), *ends)
    order = Window.partitionBy(spec.KEY).orderBy("day")
    days = days.withColumn("before", F.lag("day").over(order)).withColumn("after", F.lead("day").over(order))
    hours = lambda c: (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c) + F.date_format(c, "SSSSSS").cast("int") / 1e6) / 3600
    first = F.when(F.col("before").isNull(), F.ceil(hours("lo") / spec.STEP_HOURS)).otherwise(0)
    last = F.when(F.col("after").isNull(), F.floor(hours("hi") / spec.STEP_HOURS)).otherwise(SLOTS - 1)
    lacks = lambda k: F.when((first <= k) & (last >= k) & (F.col("stored").bitwiseAND(1 << k) == 0), 1).otherwise(0)
    within = days.select(spec.KEY, F.col("day").alias("first"), F.col("day").alias("last"), sum((lacks(k) for k in range(SLOTS)), F.lit(0)).cast("bigint").alias("missing"))
    between = days.where(F.datediff("day", "before") > 1).select(
        spec.KEY, F.date_add("before", 1).alias("first"), F.date_sub("day", 1).alias("last"), ((F.datediff("day", "before") - 1) * SLOTS).cast("bigint").alias("missing"))
    return within.where("missing > 0").union(between)


def gap_backfill_plan(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One archive request for each station and unbroken run of incomplete days.

    Times from a station's first to its last stored one are expected on the
    3-hour grid.  A stored null counts as stored, since it is never replaced.
    """
    order = Window.partitionBy(spec.KEY).orderBy("first")
    begins = F.coalesce(F.datediff("first", F.lag("last").over(order)) > 1, F.lit(True)).cast("int")
    runs = incomplete_days(obs).withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    runs = runs.groupBy(spec.KEY, "run").agg(F.min("first").alias("a"), F.max("last").alias("b"), F.sum("missing").alias("missing"))
    return runs.join(stations.select(spec.KEY, "latitude", "longitude"), spec.KEY).select(
        spec.KEY, date_text(F.col("a")).alias("start_date"), date_text(F.col("b")).alias("end_date"), "missing", "latitude", "longitude", F.lit(HOURLY_VARIABLE).alias("hourly"))


# Oracle SQL (DuckDB).
GAP_BACKFILL_PLAN_SQL = """
WITH spans AS (SELECT station_id, min(ts) AS lo, max(ts) AS hi FROM observations GROUP BY 1),
grid AS (
  SELECT station_id, unnest(generate_series(time_bucket(INTERVAL 3 HOUR, lo), hi, INTERVAL 3 HOUR)) AS ts, lo FROM spans
), missing AS (
  SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS n FROM grid
  WHERE ts >= lo AND NOT EXISTS (SELECT 1 FROM observations o WHERE o.station_id = grid.station_id AND o.ts = grid.ts) GROUP BY 1, 2
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT station_id, strftime(min(day), '%Y-%m-%d') AS start_date, strftime(max(day), '%Y-%m-%d') AS end_date,
  CAST(sum(n) AS BIGINT) AS missing, any_value(latitude) AS latitude, any_value(longitude) AS longitude, 'temperature_2m' AS hourly
FROM runs JOIN stations USING (station_id) GROUP BY station_id, run
"""
