"""A fitted tree ensemble as arrays, which predict all rows of a batch at once inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel

from nimbus import spec

TREE = re.compile(r"Tree \d+ \(weight (\S+)\):")
SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class TreeArrays:
    """The nodes of all trees in a few arrays; a node's child lies at twice its number, plus one for the left.

    A missing feature (NaN) goes right, as in Spark's own trees.
    """

    def __init__(self, description: str):
        """``description`` is the model's ``toDebugString``."""
        self.feature, self.threshold, self.child, self.value = [], [], [], []
        self.trees, self.constant = [], 0.0
        lines = iter(line.strip() for line in description.splitlines())
        for line in lines:
            if tree := TREE.match(line):
                root = len(self.value)
                depth, weight = self._grow(lines), float(tree[1])
                if depth:
                    self.trees.append((root, depth, weight))
                else:
                    self.constant += weight * self.value[root]
        self.feature, self.child = np.array(self.feature, np.intp), np.array(self.child, np.intp).ravel()
        self.threshold, self.value = np.array(self.threshold), np.array(self.value)

    def _grow(self, lines: Iterator[str]) -> int:
        """Add the node described next, with all below it, and return its depth."""
        line, node = next(lines), len(self.value)
        leaf = line.startswith("Predict:")
        feature, threshold = (0, 0.0) if leaf else SPLIT.match(line).groups()
        self.feature.append(int(feature))
        self.threshold.append(float(threshold))
        self.value.append(float(line.split()[1]) if leaf else 0.0)
        self.child.append((node, node))
        if leaf:
            return 0
        left, left_depth = len(self.value), self._grow(lines)
        next(lines)  # the line of the opposite condition
        right, right_depth = len(self.value), self._grow(lines)
        self.child[node] = (right, left)
        return 1 + max(left_depth, right_depth)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """One prediction for each column of ``features``, which has one row for each feature."""
        rows = features.shape[1]
        flat, at = np.ascontiguousarray(features).ravel(), np.arange(rows)
        out = np.full(rows, self.constant)
        for root, depth, weight in self.trees:
            node = np.full(rows, root)
            for _ in range(depth):
                left = flat.take(self.feature.take(node) * rows + at) <= self.threshold.take(node)
                node = self.child.take(2 * node + left)
            out += weight * self.value.take(node)
        return out


def tree_arrays(model) -> TreeArrays | None:
    """The arrays of a pipeline that boosts trees over the features in model order, None for any other model."""
    stages = model.stages if isinstance(model, PipelineModel) else []
    if [type(s) for s in stages] == [VectorAssembler, GBTRegressionModel] and stages[0].getInputCols() == list(spec.FEATURES):
        return TreeArrays(stages[1].toDebugString)
    return None
