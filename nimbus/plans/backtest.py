"""Backtest of the recursive forecast from every held-out origin, by horizon.

Every row of the held-out period with at least 8 rows before it (itself
included) is an origin: the forecast starts from the 8 values ending there,
exactly as a live forecast would, and each step is scored against the
observation at its target time when one exists.  All origins of all
stations run as one recursion, so the cost is linear in rows x horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions import errors as E
from nimbus.operators.forecast import forecast_from_state
from nimbus.operators.series import block_window, over_blocks


def origin_states(series: DataFrame, start: dt.datetime, rows: int = spec.ROLL_ROWS) -> DataFrame:
    """One state per origin row at or after ``start``: its 8 newest values, oldest first."""
    w = block_window()
    vals = F.array(*[F.lag(spec.VALUE, k).over(w) for k in range(rows - 1, 0, -1)], F.col(spec.VALUE))
    enough = F.count(F.lit(1)).over(w.rowsBetween(-(rows - 1), 0)) == F.lit(rows)
    return (
        over_blocks(series.select(spec.KEY, spec.TS, spec.VALUE), {"vals": vals, "_enough": enough}, rows)
        .where(F.col("_enough") & (F.col(spec.TS) >= F.lit(start)))
        .select(spec.KEY, F.col(spec.TS).alias("origin_ts"), F.col(spec.TS).alias("last_ts"), "vals")
    )


def horizon_backtest(series: DataFrame, model, start: dt.datetime = spec.TEST_CUTOFF, horizon: int = spec.HORIZON) -> DataFrame:
    """Error by step of ``model`` and of the persistence forecast over all held-out origins.

    Returns ``model, step, n, mae, rmse`` where model is 'model' or 'persistence'.
    """
    # Persistence repeats the origin's own value, so it travels along as a column.
    states = origin_states(series, start).withColumn("persistence", F.element_at("vals", -1))
    actual = series.where(F.col(spec.VALUE).isNotNull()).select(spec.KEY, F.col(spec.TS).alias("target_ts"), F.col(spec.VALUE).alias("actual"))
    # There are ``horizon`` forecasts for each observation, so only the observations are hashed and neither side is sorted.
    matched = forecast_from_state(states, model, [spec.KEY, "persistence"], horizon).join(actual.hint("shuffle_hash"), [spec.KEY, "target_ts"])
    both = F.array(*[F.struct(F.lit(name).alias("model"), F.col(c).alias("prediction")) for name, c in (("model", "prediction"), ("persistence", "persistence"))])
    joined = matched.select("step", "actual", F.explode(both).alias("_f")).select("step", "actual", "_f.*").where(F.col("prediction").isNotNull())
    a, p = F.col("actual"), F.col("prediction")
    return joined.groupBy("model", "step").agg(
        F.count(F.lit(1)).alias("n"), F.avg(E.abs_error(a, p)).alias("mae"), F.sqrt(F.avg(E.sq_error(a, p))).alias("rmse")
    )


