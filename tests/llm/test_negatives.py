"""Hard negatives against a comparison of all rows.  All vectors are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from segue.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id int, size int"


def brute_force(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = []
    for anchor, label, v in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top]
            found += [(anchor, positive, n, i, -top, -s) for n, (s, i, _) in enumerate(near[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [40, 1 << 16])
def test_all_rows_compared(spark, monkeypatch, block_rows):
    rng = random.Random(3)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    rows = [(i, rng.randrange(3), [rng.choice([-1.0, 0.0, 0.25, 0.5, rng.random()]) for _ in range(6)]) for i in range(200)]
    rows += [(i + 200, label, v) for i, label, v in rows[:40]]  # equal vectors, so that scores tie
    rows.append((990, 1, [0.0] * 6))
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_odd_rows(spark):
    nan, big = float("nan"), 3e38
    odd = [(None, 1, [1.0]), (2, None, [1.0]), (3, 1, None), (4, 1, []), (5, 1, [None]), (6, 1, [nan]), (7, 1, [math.inf]), (8, 1, [1.0, 2.0])]
    good = [(10, 1, [1.0]), (11, 1, [1.0]), (12, 2, [0.9]), (12, 2, [0.9]), (20, 1, [big]), (21, 2, [big])]
    table = spark.createDataFrame([(*r, 1, 1) for r in odd + good[:4]], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert [tuple(r) for r in found] == [(10, 11, 1, 12, 256 * 256, 256 * 230)]
    table = spark.createDataFrame([(*r, 1, 1) for r in good], SCHEMA)
    assert negatives.hard_negatives(table, F.col("vec_id") == 20).count() > 0
    assert negatives.hard_negatives(table.where(F.lit(False)), F.col("vec_id") % 10 == 0).collect() == []
