"""Replay the daily routine over landed responses: ingest, forecast, log, and score what was later observed.

A row that the ingest adds carries the day on which it arrived.  The store as of
any day is then the base plus the rows that had arrived, so all days are
ingested, forecast and scored in one pass instead of one run for each day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.operators.forecast import forecast_from_state
from nimbus.operators.series import distinct_rows, recent_history
from nimbus.plans.ingest import winning_buckets
from nimbus.sources.responses import ingest_errors
from nimbus.sources.store import AppendOnlyTable, assign_prediction_ids, new_rows, next_ids

STATE = f"{spec.KEY} string, run_day date, last_ts timestamp_ntz, vals array<double>"


def arrivals(responses: DataFrame, base: DataFrame) -> DataFrame:
    """The rows that the ingest adds to the store, each with the day it arrived."""
    return new_rows(winning_buckets(responses), base).select(
        spec.KEY, spec.TS, spec.VALUE, "response_id", F.to_date("requested_at").alias("run_day")
    )


def _newest_by_day(station: pd.DataFrame) -> pd.DataFrame:
    """The newest rows of one station after each day on which it gained some."""
    rows = station.sort_values("run_day", na_position="first", kind="stable")
    newest: list[tuple] = []
    out = []
    for day, part in rows.groupby("run_day", dropna=False, sort=False):
        newest = sorted(newest + list(zip(part[spec.TS], part[spec.VALUE])), key=lambda r: r[0])[-spec.ROLL_ROWS:]
        if not pd.isna(day) and len(newest) == spec.ROLL_ROWS and not any(pd.isna(v) for _, v in newest):
            out.append((part[spec.KEY].iloc[0], day, newest[-1][0], [v for _, v in newest]))
    return pd.DataFrame(out, columns=[spec.KEY, "run_day", "last_ts", "vals"])


def states_by_day(base: DataFrame, added: DataFrame) -> DataFrame:
    """What each station is forecast from after each day on which it gained a row.

    Stations with fewer than 8 rows, or a null among the newest 8, are left out.
    Only the newest 8 rows of a day can matter, so a station's group holds at
    most 8 rows a day.
    """
    order = Window.partitionBy(spec.KEY, "run_day").orderBy(F.desc(spec.TS))
    per_day = added.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= spec.ROLL_ROWS)
    stored = recent_history(base, spec.ROLL_ROWS).withColumn("run_day", F.lit(None).cast("date"))
    columns = [spec.KEY, "run_day", spec.TS, spec.VALUE]
    return stored.select(columns).union(per_day.select(columns)).groupBy(spec.KEY).applyInPandas(_newest_by_day, STATE)


def daily_replay(
    spark: SparkSession, responses: DataFrame, store: AppendOnlyTable, log: AppendOnlyTable, model, model_id: str, run_path: str
) -> DataFrame:
    """One row for each day of ``responses``: rows added, stations forecast, and the error of that day's forecasts.

    The added rows join the store, unusable responses are written beside the
    results with their reason, and the forecasts join the log with the time of
    their day's last request.
    """
    base = store.read(spark)
    arrivals(responses, base).write.mode("errorifexists").parquet(f"{run_path}/added")
    added = spark.read.parquet(f"{run_path}/added")
    ingest_errors(responses).write.mode("errorifexists").parquet(f"{run_path}/errors")

    states = states_by_day(base, added)
    forecast_from_state(states, model, [spec.KEY, "run_day"]).write.mode("errorifexists").parquet(f"{run_path}/forecasts")
    forecasts = spark.read.parquet(f"{run_path}/forecasts")
    store.append(added, "replay")

    days = responses.groupBy(F.to_date("requested_at").alias("run_day")).agg(F.max("requested_at").alias("_issued")).where("run_day IS NOT NULL")
    max_prediction, max_batch = next_ids(log.read(spark))
    issued = forecasts.join(days, "run_day")
    log.append(assign_prediction_ids(issued, max_prediction, max_batch, F.col("_issued"), model_id, ["run_day", spec.KEY]), "replay")

    observed = distinct_rows(store.read(spark)).where(F.col(spec.VALUE).isNotNull()).select(spec.KEY, F.col(spec.TS).alias("target_ts"), spec.VALUE)
    miss = F.col(spec.VALUE) - F.col("prediction")
    scores = forecasts.join(observed, [spec.KEY, "target_ts"]).groupBy("run_day").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse")
    )
    gained = added.groupBy("run_day").agg(F.count(F.lit(1)).alias("added"))
    forecast = forecasts.where("step = 1").groupBy("run_day").agg(F.count(F.lit(1)).alias("stations"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return days.join(gained, "run_day", "left").join(forecast, "run_day", "left").join(scores, "run_day", "left").select(
        "run_day", count("added"), count("stations"), count("n"), "mae", "rmse"
    )
