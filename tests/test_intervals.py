"""Exact quantiles by counting, against sorting."""

import random

from nimbus.operators.intervals import exact_quantiles


def test_quantiles_equal_sorting(spark):
    draw = random.Random(4)
    values = {1: [draw.gauss(0, 3) for _ in range(500)], 2: [1.5] * 20 + [1e300, -1e-300], 3: [0.25], 4: [float(draw.randrange(4)) for _ in range(100)]}
    rows = spark.createDataFrame([(k, v) for k, many in values.items() for v in many], "step int, miss double")
    found = exact_quantiles(rows, "step", "miss", (0.05, 0.5, 0.95, 1.0))
    for (step, q), value in found.items():
        assert value == min(v for v in values[step] if sum(w <= v for w in values[step]) >= q * len(values[step]) - 1e-9)
    assert len(found) == 16 and exact_quantiles(rows.where("step = 9"), "step", "miss", (0.5,)) == {}
