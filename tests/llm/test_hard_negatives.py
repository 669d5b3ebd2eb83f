"""Mined negatives against all scores, with ties, copies and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string"  # the last name is in use inside


def brute_force(rows):
    rows = sorted((i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, label, _ in rows
                  if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for anchor, kind, q in rows:
        if anchor % 5:
            continue
        score = {i: int(sum(a * b for a, b in zip(q, v))) for i, _, v in rows}
        ranked = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [i for i, label, _ in ranked if label == kind and i != anchor][:3]:
            fit = [i for i, label, _ in ranked if label != kind and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:4]
            out += [(anchor, p, k, i, score[p], score[i]) for k, i in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 16])
def test_negatives_equal_those_of_all_scores(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + rng.normal(size=6) * 0.7, 1)], int(rng.integers(3)), "x") for i in range(150)]
    rows += [(200 + i, rows[3][1], i % 2, "copy") for i in range(40)]
    rows += [(300, None, 1, None), (305, [1.0, None], 1, None), (310, [float("nan")] * 6, 1, None), (315, [float("inf")] * 6, 1, None),
             (320, rows[0][1], None, None), (None, rows[0][1], 1, None), (325, [0.0] * 6, 2, None), (330, [], 0, None), (335, [2.5, -1.0], 0, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives=3, negatives=4, block=block)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)


def test_no_rows_and_no_anchors(spark):
    some = spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(some.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(some, F.lit(False)).collect() == []
