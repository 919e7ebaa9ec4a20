"""Error expressions and the dashboard's colour bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus import spec


def error(actual: Column, predicted: Column) -> Column:
    """Signed error, actual minus predicted; NULL when either side is NULL."""
    return actual - predicted


def abs_error(actual: Column, predicted: Column) -> Column:
    return F.abs(actual - predicted)


def sq_error(actual: Column, predicted: Column) -> Column:
    return F.pow(actual - predicted, F.lit(2.0))


def pct_error(actual: Column, predicted: Column) -> Column:
    """|actual - predicted| / max(|actual|, eps), the guarded relative error."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(spec.MAPE_EPS))


def band(metric: Column, bounds: tuple[float, float]) -> Column:
    """'red' from the upper bound, 'yellow' from the lower, else 'green'; NULL stays NULL."""
    yellow, red = bounds
    return (
        F.when(metric.isNull(), F.lit(None).cast("string"))
        .when(metric >= F.lit(red), F.lit("red"))
        .when(metric >= F.lit(yellow), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def mae_band(metric: Column) -> Column:
    return band(metric, spec.MAE_BANDS)


def rmse_band(metric: Column) -> Column:
    return band(metric, spec.RMSE_BANDS)
