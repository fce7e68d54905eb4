"""Nearest vectors against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import top_k
from tillroll.llm.top_k import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("scale", [0.2, 1e6])
def test_matches_scoring_all(spark, monkeypatch, scale):
    monkeypatch.setattr(top_k, "BLOCK", 3)
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.choice([-1.5, 0.1, 0.7], 6) * scale], 0) for i in range(400)]
    rows += [(1000, None, 1), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1002, [float("nan")] * 6, 1), (1003, [float("inf")] * 6, 1), (None, [1.0] * 6, 1), (1050, [], 1)]
    got = nearest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0).collect()
    whole = [(i, np.floor(256 * np.array(v)).astype(object)) for i, v, _ in rows[:400]]
    expected = []
    for q, v in whole:
        if q % 50 == 0:
            best = sorted((-int((v * w).sum()), i) for i, w in whole if i != q)[:5]
            expected += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [0.5, 0.0], 0), (50, [1.0], 0)], SCHEMA)
    got = sorted(map(tuple, nearest(rows, F.col("vec_id") % 50 == 0).collect()))
    assert got == [(0, 1, 1, 256 * 256 * 5), (0, 2, 2, 256 * 128)]
    assert nearest(rows.limit(0), F.lit(True)).collect() == []
