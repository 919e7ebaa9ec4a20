"""Recursive multi-step forecasting of every station at once.

A window cannot read its own output, so the recursion runs across stations
instead: each station becomes one state row holding its newest 8 values, and
every step is a projection that computes the step's features from that
array, applies the model and shifts the prediction in as the newest value.
The 24 steps chain into one stage with no shuffle; the plan stays linear
because each step reads the previous step's columns by name.  With a
boosted-tree pipeline the same steps run over whole batches of states as
arrays, since passing every row of every step through the pipeline's vectors
takes many times longer than the trees themselves.

A model is anything with ``transform(df)`` that reads the feature columns in
``spec.FEATURES`` and adds a ``prediction`` column: a fitted Spark ML
pipeline, or an :class:`ExpressionModel` written as a Spark expression.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus import spec
from nimbus.functions.calendar import cycles
from nimbus.functions.timefmt import hours_after
from nimbus.operators.ensemble import TreeArrays, tree_arrays
from nimbus.operators.series import distinct_rows, recent_history


class ExpressionModel:
    """A model given as a function from feature columns to a prediction column."""

    def __init__(self, fn: Callable[[dict[str, Column]], Column], name: str = "expression"):
        self.fn = fn
        self.name = name

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.fn({n: F.col(n) for n in spec.FEATURES}).cast("double"))


def constant_model(value: float) -> ExpressionModel:
    return ExpressionModel(lambda f: F.lit(float(value)), name=f"constant_{value}")


def mean_of_last_two() -> ExpressionModel:
    """The linear model (lag_1 + lag_2) / 2; NULL when either lag is NULL."""
    return ExpressionModel(lambda f: (f["lag_1"] + f["lag_2"]) / 2, name="mean_of_last_two")


def linear_model(coefficients: dict[str, float], intercept: float = 0.0) -> ExpressionModel:
    def fn(f: dict[str, Column]) -> Column:
        out = F.lit(float(intercept))
        for name, c in coefficients.items():
            out = out + f[name] * F.lit(float(c))
        return out

    return ExpressionModel(fn, name="linear")


def forecast_state(obs: DataFrame, rows: int = spec.ROLL_ROWS) -> DataFrame:
    """One row per station: its newest ``rows`` values oldest first, their count and last time.

    Only ``rows`` rows per station reach the aggregation (a group limit), so
    the state is bounded whatever the station's history length.
    """
    recent = recent_history(obs, rows)
    return recent.groupBy(spec.KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(spec.TS).alias("last_ts"),
        F.transform(F.sort_array(F.collect_list(F.struct(spec.TS, spec.VALUE))), lambda x: x[spec.VALUE]).alias("vals"),
    )


def skipped_stations(obs: DataFrame, rows: int = spec.ROLL_ROWS) -> DataFrame:
    """Stations with fewer than ``rows`` distinct rows, which cannot be forecast."""
    return (
        distinct_rows(obs)
        .groupBy(spec.KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") < rows)
        .withColumn("reason", F.lit(f"fewer than {rows} rows"))
    )


def _moments(vals: Column) -> Column:
    """Count, mean and sum of squared deviations of the non-null values (one Welford pass)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        n = acc["n"] + 1
        delta = x - acc["mean"]
        mean = acc["mean"] + delta / n
        return F.when(x.isNull(), acc).otherwise(
            F.struct(n.alias("n"), mean.alias("mean"), (acc["m2"] + delta * (x - mean)).alias("m2"))
        )

    return F.aggregate(vals, start, step)


def _feature_exprs(step: int, step_hours: int) -> dict[str, Column]:
    """The 11 features of ``step`` as expressions over the value array."""
    vals = F.col("vals")
    target = hours_after(F.col("last_ts"), step_hours * step)
    m = F.col("_m")
    return {
        **cycles(target),
        "lag_1": F.element_at(vals, -1),
        "lag_2": F.element_at(vals, -2),
        "lag_3": F.element_at(vals, -3),
        "lag_8": F.element_at(vals, -8),
        "roll_mean_8": F.when(m["n"] > 0, m["mean"]),
        "roll_std_8": F.when(m["n"] >= 2, F.sqrt(m["m2"] / (m["n"] - 1))),
        "trend_1": F.element_at(vals, -1) - F.element_at(vals, -2),
    }


def _with_moments(df: DataFrame) -> DataFrame:
    """Add the moments of the value array as one struct column ``_m``, read by the features."""
    return df.withColumn("_m", _moments(F.col("vals")))


def _step_features(df: DataFrame, step: int, step_hours: int) -> DataFrame:
    """Add the 11 feature columns for ``step`` from the value array and its moments."""
    return _with_moments(df).withColumns(_feature_exprs(step, step_hours))


def _calendar(spark: SparkSession) -> dict[str, np.ndarray]:
    """The calendar features by hour of day and by day of year, from the expressions that training uses."""
    first = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    # Day by day through a leap year, each day one hour later than the day before.
    days = spark.range(366).select("id", *[c.alias(n) for n, c in cycles(hours_after(first, F.col("id") * 24 + F.col("id") % 24)).items()])
    table = days.toPandas().sort_values("id")
    return {n: table[n].to_numpy() for n in table.columns if n != "id"}


def _array_moments(vals: list[np.ndarray], known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of the known values, as :func:`_moments` computes them."""
    n, mean, m2 = np.zeros(len(vals[0])), np.zeros(len(vals[0])), np.zeros(len(vals[0]))
    for x, ok in zip(vals, known):
        delta = x - mean
        moved = mean + delta / (n + 1)
        m2 = np.where(ok, m2 + delta * (x - moved), m2)
        mean = np.where(ok, moved, mean)
        n += ok
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(n > 0, mean, np.nan), np.where(n >= 2, np.sqrt(m2 / (n - 1)), np.nan)


def _forecast_arrays(last_ts: np.ndarray, vals: np.ndarray, known: np.ndarray, trees: TreeArrays, calendar: dict, horizon: int, step_hours: int) -> np.ndarray:
    """The predictions of all steps, one row for each state; ``known`` is false where a value is missing."""
    window, present, out = list(vals.T.copy()), list(known.T.copy()), []
    for step in range(1, horizon + 1):
        target = last_ts + np.timedelta64(step * step_hours, "h")
        day = target.astype("datetime64[D]")
        hour = (target - day) // np.timedelta64(1, "h")
        day_of_year = (day - day.astype("datetime64[Y]")).astype(int)
        mean, deviation = _array_moments(window, present)
        features = {
            **{n: table.take(hour if n.startswith("hour") else day_of_year) for n, table in calendar.items()},
            **{f"lag_{k}": window[-k] for k in spec.LAGS},
            "roll_mean_8": mean,
            "roll_std_8": deviation,
            "trend_1": window[-1] - window[-2],
        }
        out.append(trees.predict(np.stack([features[n] for n in spec.FEATURES])))
        window, present = [*window[1:], out[-1]], [*present[1:], np.ones(len(last_ts), bool)]
    return np.stack(out, axis=1)


def _forecast_batches(state: DataFrame, trees: TreeArrays, horizon: int, rows: int, step_hours: int) -> DataFrame:
    """``state`` with the array of its predictions, ``_preds``, in place of its values."""
    calendar = _calendar(state.sparkSession)
    kept = [c for c in state.columns if c != "vals"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vals").flatten()
            vals, known = (a.to_numpy(zero_copy_only=False).reshape(-1, rows) for a in (flat, flat.is_valid()))
            last_ts = batch.column("last_ts").to_numpy(zero_copy_only=False)
            found = _forecast_arrays(last_ts, vals.astype(float), known, trees, calendar, horizon, step_hours)
            ends = pa.array(np.arange(batch.num_rows + 1) * horizon, pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.ListArray.from_arrays(ends, found.ravel())], [*kept, "_preds"])

    return state.mapInArrow(run, T.StructType([*state.select(kept).schema, T.StructField("_preds", T.ArrayType(T.DoubleType()))]))


def _forecast_columns(state: DataFrame, model, horizon: int, rows: int, step_hours: int) -> DataFrame:
    """The same for any model, one projection for each step."""
    kept = [c for c in state.columns if c != "vals"]
    df = state.withColumn("_preds", F.array().cast("array<double>"))
    for step in range(1, horizon + 1):
        if isinstance(model, ExpressionModel):
            # One projection per step: the model's expression over the feature expressions.
            df = _with_moments(df)
            p = model.fn(_feature_exprs(step, step_hours)).cast("double")
        else:
            df = model.transform(_step_features(df, step, step_hours))
            p = F.col("prediction").cast("double")
        df = df.select(
            *kept,
            F.slice(F.concat(F.col("vals"), F.array(p)), 2, rows).alias("vals"),
            F.concat(F.col("_preds"), F.array(p)).alias("_preds"),
        )
    return df


def forecast_from_state(
    state: DataFrame,
    model,
    keys: list[str],
    horizon: int = spec.HORIZON,
    rows: int = spec.ROLL_ROWS,
    step_hours: int = spec.STEP_HOURS,
) -> DataFrame:
    """Run the recursion from state rows ``*keys, last_ts, vals``.

    Returns ``*keys, step, target_ts, prediction``.
    """
    state, trees = state.select(*keys, "last_ts", "vals"), tree_arrays(model)
    if trees:
        df = _forecast_batches(state, trees, horizon, rows, step_hours)
    else:
        df = _forecast_columns(state, model, horizon, rows, step_hours)
    # The outer form keeps Catalyst from inferring a size filter on the array,
    # which it would push down and expand through every step's expression.
    # The array always holds ``horizon`` entries, so no row is lost.
    out = df.select(*keys, "last_ts", F.posexplode_outer("_preds").alias("_pos", "prediction"))
    step = (F.col("_pos") + 1).cast("int")
    return out.select(
        *keys,
        step.alias("step"),
        hours_after(F.col("last_ts"), step * step_hours).alias("target_ts"),
        "prediction",
    )


def recursive_forecast(
    obs: DataFrame,
    model,
    horizon: int = spec.HORIZON,
    rows: int = spec.ROLL_ROWS,
    step_hours: int = spec.STEP_HOURS,
) -> DataFrame:
    """Forecast ``horizon`` steps per station with at least ``rows`` rows.

    Returns ``station_id, step, target_ts, prediction`` where step k targets
    the station's last time plus k steps.
    """
    state = forecast_state(obs, rows).where(F.col("n_rows") >= rows)
    return forecast_from_state(state, model, [spec.KEY], horizon, rows, step_hours)


# Oracle SQL (DuckDB): the mean-of-last-two recursion as a recursive CTE.
RECURSIVE_FORECAST_LINEAR_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT station_id, ts, value FROM observations),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) AS rk,
         count(*) OVER (PARTITION BY station_id) AS cnt FROM d
),
seed AS (
  SELECT station_id, max(ts) AS last_ts,
         max(value) FILTER (WHERE rk = 2) AS a, max(value) FILTER (WHERE rk = 1) AS b
  FROM r WHERE cnt >= 8 AND rk <= 2 GROUP BY station_id
),
rec(station_id, last_ts, step, a, b) AS (
  SELECT station_id, last_ts, 0, a, b FROM seed
  UNION ALL
  SELECT station_id, last_ts, step + 1, b, (a + b) / 2 FROM rec WHERE step < 24
)
SELECT station_id, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL 3 HOUR AS target_ts, b AS prediction
FROM rec WHERE step >= 1
"""
