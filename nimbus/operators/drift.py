"""How far the features of newer rows have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus import spec

COLUMNS = ("value", "lag_1", "lag_2", "lag_3", "lag_8", "roll_mean_8", "roll_std_8", "trend_1")
DECIMALS = 6


def value_counts(split: DataFrame) -> DataFrame:
    """Train and test rows for each feature, calendar month and rounded value x."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), (F.round(c, DECIMALS) + 0.0).alias("x")) for c in COLUMNS]))
    rows = split.where(F.col("split").isin("train", "test")).select("split", F.month(spec.TS).alias("month"), pairs.alias("p"))
    part = lambda name: F.count_if(F.col("split") == name).alias(name)
    return rows.groupBy("p.feature", "month", "p.x").agg(part("train"), part("test"))


def feature_drift(counts: DataFrame) -> DataFrame:
    """Greatest distance between the train and test distribution of each feature and calendar month.

    ``counts`` are those of ``value_counts``.  Running totals are taken in two
    steps, over whole units and then within each unit, so no task sorts all values
    of a feature: a unit holds at most a million values of six decimal places.
    """
    group = ["feature", "month"]
    counts = counts.withColumn("unit", F.floor("x"))
    units = counts.groupBy(*group, "unit").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    units = units.select(
        *group, "unit", earlier("train").alias("train_before"), earlier("test").alias("test_before"),
        F.sum("train").over(whole).alias("n_train"), F.sum("test").over(whole).alias("n_test"),
    ).where("n_train > 0 AND n_test > 0")
    upto = Window.partitionBy(*group, "unit").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: (F.sum(c).over(upto) + F.col(f"{c}_before")) / F.col(f"n_{c}")
    distances = counts.join(units, [*group, "unit"]).select(*group, "n_train", "n_test", F.abs(share("train") - share("test")).alias("d"))
    return distances.groupBy(*group, "n_train", "n_test").agg(F.max("d").alias("drift"))
