"""Connected components of a link table, on any number of machines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import stored


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of each batch: one link from every node to its smallest."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        links = [(root(x), x) for x in list(parent)]
        links = [(a, b) for a, b in links if a != b]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], batch.schema.field(i).type) for i in (0, 1)], names=["a", "b"])


def followed(steps: DataFrame) -> DataFrame:
    """Where the steps of each node end, from ``steps`` (node, to), which form no circle.

    A node may lead to itself or to one without a step.  Every pass doubles the
    steps taken, so the longest chain sets the number of passes by its logarithm.
    """
    while True:
        beyond = steps.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moved = F.coalesce(F.col("next") != F.col("to"), F.lit(False)).alias("moved")
        further = stored(steps.join(beyond, "to", "left").select("node", F.coalesce("next", "to").alias("to"), moved), "steps")
        steps = further.select("node", "to")
        if further.where("moved").isEmpty():
            return steps


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds two columns of one orderable type, in any direction;
    nulls and links of a node with itself are ignored.  Returns ``node`` and
    ``component``, the smallest node that it reaches.

    Every task first folds its own links with union-find.  Then each node is
    merged into its smallest neighbour and the links are relabelled, until
    none is left; the merges of all rounds, applied in turn, give the
    component.  From the second round on, merges are followed to their end, so
    long chains do not take a round for each link.  A node with very many links
    costs no more than its rows: minima are combined before the shuffle, and the
    relabelling joins read written tables, which Spark can split.
    """
    a, b = (F.col(c) for c in links.columns)
    kind = links.schema[0].dataType.simpleString()
    tidy = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b")
    left = stored(tidy.mapInArrow(_fold, f"a {kind}, b {kind}").distinct(), "links")
    merged = None
    while not left.isEmpty():
        ends = left.select("a", "b").union(left.select(F.col("b"), F.col("a")))
        step = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("to")), "merges")
        if merged is not None:
            step = followed(step)
        merged = step if merged is None else stored(
            merged.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select("node", F.coalesce("next", "to").alias("to")),
            "components",
        )
        left = left.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(
            step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"
        )
        left = stored(left.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if merged is None:
        merged = left.select(F.col("a").alias("node"), F.col("b").alias("to"))
    return merged.select("node", F.col("to").alias("component"))
