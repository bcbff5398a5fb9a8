"""Similar items against brute force, and power laws against known lines."""

from __future__ import annotations

import math
import random

import pytest

from segue.operators import companions
from segue.operators.popularity import power_law


@pytest.mark.parametrize("near", [1, 4, 1000])
def test_similar_items_equal_brute_force(spark, monkeypatch, near):
    monkeypatch.setattr(companions, "NEAR", near)
    draw = random.Random(near)
    # Some items are in most lists and many in two or three, so both kinds of pairs occur.
    lists = {p: [f"i{int(120 * draw.random() ** 3)}" for _ in range(draw.randint(0, 9))] for p in range(150)}
    lists |= {900: None, 901: [None, " ", "i1", "i1"], 902: ["only here"]}
    held = {}
    for pid, items in lists.items():
        for item in items or []:
            if item and item.strip():
                held.setdefault(item, set()).add(pid)
    held = {i: ps for i, ps in held.items() if len(ps) >= 2}
    want = set()
    for a, x in held.items():
        others = sorted((1.0 - len(x & y) / len(x | y), b, len(x & y)) for b, y in held.items() if b != a and x & y)
        want |= {(a, rank, b, n, d) for rank, (d, b, n) in enumerate(others[:3], 1)}
    found = companions.similar_items(spark.createDataFrame(list(lists.items()), "pid long, items array<string>"), k=3)
    assert {tuple(r) for r in found.collect()} == want


def test_no_lists_have_no_similar_items(spark):
    assert companions.similar_items(spark.createDataFrame([], "pid long, items array<string>")).count() == 0


def counts(spark, occurrences):
    return spark.createDataFrame([(str(i), n) for i, n in enumerate(occurrences)], "item string, occurrences long")


def test_power_law_recovers_a_line_and_ignores_scale(spark):
    occurrences = [round(10**9 * rank**-0.8) for rank in range(1, 3001)]
    fits, doubled = ({r.top: r for r in power_law(counts(spark, n), (50, 0)).collect()}
                     for n in (occurrences, [2 * n for n in occurrences]))
    assert fits[50].items == 50 and fits[0].items == 3000
    for top, fit in fits.items():
        assert (fit.slope, fit.intercept, fit.r_squared) == pytest.approx((-0.8, 9, 1), abs=1e-6)
        assert (doubled[top].slope, doubled[top].intercept) == pytest.approx((fit.slope, fit.intercept + math.log10(2)))


def test_power_law_of_few_or_equal_counts(spark):
    assert [tuple(r) for r in power_law(counts(spark, []), (10,)).collect()] == [(10, 0, None, None, None)]
    assert [tuple(r) for r in power_law(counts(spark, [7]), (10,)).collect()] == [(10, 1, None, None, None)]
    level = power_law(counts(spark, [100] * 500), (0,)).first()
    assert (level.items, level.slope, level.r_squared) == (500, 0, None) and level.intercept == pytest.approx(2)
