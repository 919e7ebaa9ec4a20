"""Regular 3-hour buckets from irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus import spec


def bucket_start(ts, hours: int = spec.STEP_HOURS):
    """Start of the ``hours``-wide bucket holding ``ts``, on a grid from midnight.

    Spark's tumbling windows are aligned to the epoch, which matches a grid
    from midnight whenever the width divides 24 hours.
    """
    if 24 % hours:
        raise ValueError("bucket width must divide 24 hours")
    return F.window(ts, f"{hours} hours").start


def resample_mean(readings: DataFrame, keys=(spec.KEY,), hours: int = spec.STEP_HOURS) -> DataFrame:
    """Mean of the non-null values of each key per bucket ``[t, t + hours)``.

    Buckets with no non-null value vanish.  The aggregation is partial, so a
    station with far more readings than others is still pre-reduced on the
    map side, and its buckets spread over many reducers.
    Returns ``*keys, ts, value, n``.
    """
    return (
        readings.groupBy(*keys, bucket_start(F.col("ts"), hours).alias("ts"))
        .agg(F.avg("value").alias("value"), F.count("value").alias("n"))
        .where(F.col("n") > 0)
    )

