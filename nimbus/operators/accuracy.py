"""Forecast accuracy: per-pair errors and per-station and per-step aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions import errors as E
from nimbus.operators.series import distinct_rows


def _complete(actual: Column, predicted: Column) -> Column:
    return actual.isNotNull() & predicted.isNotNull()


def residuals(pairs: DataFrame) -> DataFrame:
    a, p = F.col("actual"), F.col("prediction")
    return pairs.select(
        spec.KEY, spec.TS, E.error(a, p).alias("error"), E.abs_error(a, p).alias("abs_error"), E.sq_error(a, p).alias("sq_error")
    )


def mae(pairs: DataFrame) -> DataFrame:
    a, p = F.col("actual"), F.col("prediction")
    return (
        pairs.where(_complete(a, p))
        .groupBy(spec.KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(E.abs_error(a, p)).alias("mae"))
    )


def rmse(pairs: DataFrame) -> DataFrame:
    a, p = F.col("actual"), F.col("prediction")
    return (
        pairs.where(_complete(a, p))
        .groupBy(spec.KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(E.sq_error(a, p))).alias("rmse"))
    )


def mape(pairs: DataFrame) -> DataFrame:
    """100 x mean guarded relative error, plus the count of exact-zero actuals that inflate it."""
    a, p = F.col("actual"), F.col("prediction")
    return (
        pairs.where(_complete(a, p))
        .groupBy(spec.KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.avg(E.pct_error(a, p)) * 100).alias("mape"),
            F.count_if(a == 0).alias("zero_actuals"),
        )
    )


def live_accuracy(pairs: DataFrame) -> DataFrame:
    """n counts every matched row; MAE and RMSE use complete rows, rounded to 4 places."""
    a, p = F.col("actual"), F.col("prediction")
    ok = _complete(a, p)
    return pairs.groupBy(spec.KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(F.when(ok, E.abs_error(a, p))), 4).alias("mae"),
        F.round(F.sqrt(F.avg(F.when(ok, E.sq_error(a, p)))), 4).alias("rmse"),
    )


def forecast_error_by_step(preds: DataFrame, obs: DataFrame) -> DataFrame:
    """Error of every logged forecast row against the later observation, by step.

    All rows of all batches count.  Observations are deduplicated first, so
    the join is many log rows to one observation; adaptive execution splits a
    heavily forecast station's partition if it is skewed.
    """
    actual = distinct_rows(obs).where(F.col(spec.VALUE).isNotNull()).withColumnRenamed(spec.TS, "target_ts")
    rows = preds.where(F.col("prediction").isNotNull()).select(spec.KEY, "target_ts", "step", "prediction")
    joined = rows.join(actual, [spec.KEY, "target_ts"], "inner")
    a, p = F.col(spec.VALUE), F.col("prediction")
    return joined.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.avg(E.abs_error(a, p)).alias("mae"), F.sqrt(F.avg(E.sq_error(a, p))).alias("rmse")
    )


def baseline_scores(rows: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row over all rows: n, MAE, RMSE and MAPE of ``predicted`` against ``label``."""
    a, p = F.col(label), F.col(predicted)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(E.abs_error(a, p)).alias("mae"),
        F.sqrt(F.avg(E.sq_error(a, p))).alias("rmse"),
        (F.avg(E.pct_error(a, p)) * 100).alias("mape"),
    )


def persistence_baseline(test_rows: DataFrame) -> DataFrame:
    """Scores of repeating the last value (lag_1) on the test rows."""
    return baseline_scores(test_rows, spec.VALUE, "lag_1")


# Oracle SQL (DuckDB), built on the matched pairs of observed_vs_predicted.
def residuals_sql(pairs_sql: str) -> str:
    return f"""
SELECT station_id, ts, actual - prediction AS error, abs(actual - prediction) AS abs_error,
       pow(actual - prediction, 2) AS sq_error FROM ({pairs_sql})
"""


def mae_sql(pairs_sql: str) -> str:
    return f"""
SELECT station_id, count(*) AS n, avg(abs(actual - prediction)) AS mae FROM ({pairs_sql})
WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY station_id
"""


def rmse_sql(pairs_sql: str) -> str:
    return f"""
SELECT station_id, count(*) AS n, sqrt(avg(pow(actual - prediction, 2))) AS rmse FROM ({pairs_sql})
WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY station_id
"""


def mape_sql(pairs_sql: str) -> str:
    return f"""
SELECT station_id, count(*) AS n,
  100 * avg(abs(actual - prediction) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
  count(*) FILTER (WHERE actual = 0) AS zero_actuals
FROM ({pairs_sql}) WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY station_id
"""


def live_accuracy_sql(pairs_sql: str) -> str:
    return f"""
SELECT station_id, count(*) AS n,
  round(avg(abs(actual - prediction)) FILTER (WHERE actual IS NOT NULL AND prediction IS NOT NULL), 4) AS mae,
  round(sqrt(avg(pow(actual - prediction, 2)) FILTER (WHERE actual IS NOT NULL AND prediction IS NOT NULL)), 4) AS rmse
FROM ({pairs_sql}) GROUP BY station_id
"""


FORECAST_ERROR_BY_STEP_SQL = """
SELECT p.step, count(*) AS n, avg(abs(o.value - p.prediction)) AS mae, sqrt(avg(pow(o.value - p.prediction, 2))) AS rmse
FROM predictions p
JOIN (SELECT DISTINCT station_id, ts, value FROM observations WHERE value IS NOT NULL) o
  ON o.station_id = p.station_id AND o.ts = p.target_ts
WHERE p.prediction IS NOT NULL GROUP BY p.step
"""


def monitoring_run_sql(pairs_sql: str, run_time, model_id: str) -> str:
    return f"""
SELECT station_id, TIMESTAMP '{run_time:%Y-%m-%d %H:%M:%S}' AS evaluated_at, n, mae, rmse, '{model_id}' AS model_id
FROM ({live_accuracy_sql(pairs_sql)})
"""
