"""Similarity search checked against brute force over small built sets."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from segue.functions.minhash import HASH_PRIME, hash_parameters
from segue.operators import similarity as sim


def make_sets(spark, n=60, seed=5):
    rng = random.Random(seed)
    rows = []
    for pid in range(n):
        base = rng.randrange(6)
        # Clustered sets: members of one cluster share most items, plus a few exact
        # duplicates and tiny sets.
        items = {base * 10 + rng.randrange(8) for _ in range(rng.randrange(2, 9))}
        if pid % 17 == 0:
            items = {1, 2}
        rows.append((pid, sorted(items)))
    rows.append((999, [3]))
    df = spark.createDataFrame(rows, "pid long, indices array<int>")
    return df, {p: set(i) for p, i in rows}


def jaccard_distance(a, b):
    return 1 - len(a & b) / len(a | b)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.95, 1.0])
def test_exact_similarity_join_equals_brute_force(spark, threshold):
    df, sets = make_sets(spark)
    searchable = {p: s for p, s in sets.items() if len(s) >= 2}
    want = {(a, b): jaccard_distance(sa, sb) for (a, sa), (b, sb) in itertools.product(searchable.items(), repeat=2)
            if jaccard_distance(sa, sb) < threshold}
    got = {(r.idA, r.idB): r.distance for r in sim.similarity_join(sim.item_sets(df), threshold).collect()}
    assert set(got) == set(want)
    for key, d in want.items():
        assert got[key] == pytest.approx(d)


def test_drop_identical_removes_zero_distances(spark):
    df, _ = make_sets(spark)
    rows = sim.similarity_join(sim.item_sets(df), 0.6, drop_identical=True).collect()
    assert rows and all(r.distance > 0 for r in rows)


def signature_of(items, params):
    return [min(((1 + x) * a + b) % HASH_PRIME for x in items) for a, b in params]


def test_approx_join_is_exact_join_restricted_to_shared_buckets(spark):
    df, sets = make_sets(spark)
    params = hash_parameters(3, seed=11)
    searchable = {p: s for p, s in sets.items() if len(s) >= 2}
    sigs = {p: signature_of(s, params) for p, s in searchable.items()}
    want = {(a, b) for (a, sa), (b, sb) in itertools.product(searchable.items(), repeat=2)
            if jaccard_distance(sa, sb) < 0.6 and any(x == y for x, y in zip(sigs[a], sigs[b]))}
    got = {(r.idA, r.idB) for r in sim.similarity_join(sim.item_sets(df), 0.6, params=params).collect()}
    assert got == want


def test_signatures_match_the_hash_rule(spark):
    df, sets = make_sets(spark)
    params = hash_parameters(5)
    got = {r.pid: r.signature for r in sim.with_signatures(sim.item_sets(df), params).collect()}
    for pid, sig in got.items():
        assert sig == signature_of(sets[pid], params)


def test_batch_neighbors_are_first_exact_rows_among_candidates(spark):
    df, sets = make_sets(spark)
    params = hash_parameters(5, seed=3)
    queries = df.where(F.col("pid") < 10)
    corpus = df.where(F.col("pid") >= 10)
    q, c = sim.item_sets(queries), sim.item_sets(corpus)
    got = {}
    for r in sim.batch_neighbors(q, c, k=4, params=params).orderBy("pid", "rank").collect():
        got.setdefault(r.pid, []).append(r.recpid)
    searchable_c = {p: s for p, s in sets.items() if p >= 10 and len(s) >= 2}
    for pid in range(10):
        if len(sets[pid]) < 2:
            continue
        qs = signature_of(sets[pid], params)
        cands = [p for p, s in searchable_c.items()
                 if any(x == y for x, y in zip(qs, signature_of(s, params)))]
        ranked = sorted(cands, key=lambda p: (jaccard_distance(sets[pid], searchable_c[p]), p))[:4]
        assert got.get(pid, []) == ranked


def test_exact_neighbors_brute_force(spark):
    df, sets = make_sets(spark)
    q, c = sim.item_sets(df.where(F.col("pid") < 10)), sim.item_sets(df.where(F.col("pid") >= 10))
    got = {}
    for r in sim.exact_neighbors(q, c, k=5).orderBy("pid", "rank").collect():
        got.setdefault(r.pid, []).append(r.recpid)
    corpus = {p: s for p, s in sets.items() if p >= 10 and len(s) >= 2}
    for pid in range(10):
        if len(sets[pid]) < 2:
            continue
        near = [p for p, s in corpus.items() if sets[pid] & s]
        assert got.get(pid, []) == sorted(near, key=lambda p: (jaccard_distance(sets[pid], corpus[p]), p))[:5]


def test_exact_neighbors_with_common_indices_equal_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for pid in range(80):
        # Index 0 is held by most playlists, 1 and 2 by many: their rows are spread.
        items = {0} if pid % 5 else set()
        items |= {1} if pid % 3 == 0 else set()
        items |= {2} if pid % 4 == 0 else set()
        items |= {rng.randrange(3, 40) for _ in range(rng.randrange(0, 5))}
        if len(items) < 2:
            items |= {0, 1}
        rows.append((pid, sorted(items)))
    df = spark.createDataFrame(rows, "pid long, indices array<int>")
    sets = {p: set(i) for p, i in rows}
    q, c = sim.item_sets(df.where(F.col("pid") < 20)), sim.item_sets(df)
    got = {}
    for r in sim.exact_neighbors(q, c, k=6, exclude_self=True).orderBy("pid", "rank").collect():
        got.setdefault(r.pid, []).append((r.recpid, round(r.distance, 9)))
    for pid in range(20):
        near = [(p, round(jaccard_distance(sets[pid], s), 9)) for p, s in sets.items() if p != pid and sets[pid] & s]
        assert got.get(pid, []) == sorted(near, key=lambda x: (x[1], x[0]))[:6]


def test_batch_neighbors_with_large_buckets_equal_brute_force(spark):
    rng = random.Random(21)
    rows = []
    for pid in range(90):
        items = {0} if pid % 4 else set()
        items |= {1} if pid % 3 == 0 else set()
        items |= {rng.randrange(2, 30) for _ in range(rng.randrange(1, 6))}
        if len(items) < 2:
            items |= {0, 1}
        rows.append((pid, sorted(items)))
    df = spark.createDataFrame(rows, "pid long, indices array<int>")
    sets = {p: set(i) for p, i in rows}
    params = hash_parameters(3, seed=4)
    q, c = sim.item_sets(df.where(F.col("pid") < 25)), sim.item_sets(df)
    got = {}
    for r in sim.batch_neighbors(q, c, k=5, params=params, exclude_self=True).orderBy("pid", "rank").collect():
        got.setdefault(r.pid, []).append((r.recpid, round(r.distance, 9)))
    sigs = {p: signature_of(s, params) for p, s in sets.items()}
    for pid in range(25):
        cands = [p for p in sets if p != pid and any(x == y for x, y in zip(sigs[pid], sigs[p]))]
        want = sorted(((p, round(jaccard_distance(sets[pid], sets[p]), 9)) for p in cands), key=lambda x: (x[1], x[0]))
        assert got.get(pid, []) == want[:5], pid


@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize("k", [1, 5, 40])
def test_exact_neighbors_with_common_and_rare_indices(spark, k, exclude_self):
    """Small indices are held by many, large ones by few; some sets have only one of both kinds."""
    rng = random.Random(k)
    sets = {}
    for pid in range(150):
        often = {min(int(rng.expovariate(0.1)), 127) for _ in range(rng.choice([0, 3, 10]))}
        seldom = {rng.randrange(64, 400) for _ in range(rng.choice([0, 2, 8]))}
        sets[pid] = often | seldom or {0, 63}
    sets |= {200 + pid: sets[pid] for pid in range(20)}  # copies, so that distances tie
    df = spark.createDataFrame([(p, sorted(i)) for p, i in sets.items()], "pid long, indices array<int>")
    queries = sim.item_sets(df.where("pid % 4 = 0"), 1)
    got = {}
    for r in sim.exact_neighbors(queries, sim.item_sets(df, 1), k, exclude_self).orderBy("pid", "rank").collect():
        got.setdefault(r.pid, []).append((r.distance, r.recpid))
    for pid in (p for p in sets if p % 4 == 0):
        near = [(1.0 - len(sets[pid] & s) / len(sets[pid] | s), p) for p, s in sets.items()
                if sets[pid] & s and not (exclude_self and p == pid)]
        assert got.get(pid, []) == sorted(near)[:k], pid
