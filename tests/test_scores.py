"""Scores of continued playlists, title search and distance buckets against plain Python."""

from __future__ import annotations

import math

import pytest
from segue.operators import vocabulary
from segue.plans import corpus, search


def score(listed, truth):
    """(relevant, hits, r_precision, ndcg, clicks) of one list."""
    ranks = [i for i, t in enumerate(listed, 1) if t in truth]
    if not truth:
        return 0, 0, None, None, None
    best = sum(1 / math.log2(i + 1) for i in range(1, min(len(truth), 500) + 1))
    return (len(truth), len(ranks), sum(r <= len(truth) for r in ranks) / len(truth),
            sum(1 / math.log2(r + 1) for r in ranks) / best, (ranks[0] - 1) // 10 if ranks else 51)


def test_title_neighbors_equal_brute_force(spark, odd_dir):
    words = {"corpus": {}, "query": {}}
    for r in corpus.canonical_title_tokens(spark, odd_dir).collect():
        words[r.source][r.pid] = {t for t in r.tokens if t}
    held = [w for ws in words["corpus"].values() for w in ws]
    common = {w for w in held if held.count(w) >= 2}
    near = {}
    for q, a in words["query"].items():
        a = a & common
        pairs = [(1 - len(a & b) / len(a | b), p) for p, b in ((p, b & common) for p, b in words["corpus"].items()) if a & b]
        near |= {(q, i): (p, pytest.approx(d)) for i, (d, p) in enumerate(sorted(pairs)[:7], 1)}
    assert near and {(r.pid, r["rank"]): (r.recpid, r.distance) for r in search.title_neighbors(spark, odd_dir, k=7).collect()} == near


def test_distance_buckets_hold_every_neighbour(spark, sf0001):
    rows = search.neighbor_distance_histogram(spark, sf0001).orderBy("bucket").collect()
    assert [r.bucket for r in rows] == list(range(11))
    assert sum(r.exact for r in rows) == search.exact_neighbor_playlists(spark, sf0001).count()
    assert all(sum(r.minhash for r in rows[:i]) <= sum(r.exact for r in rows[:i]) for i in range(12))


def test_title_lengths_and_their_summary(spark, sf0001, tmp_path):
    lengths = {r.n_tokens: r.playlists for r in corpus.title_length_profile(spark, sf0001, str(tmp_path)).collect()}
    names = [r.name or "" for r in corpus.latest_playlist_snapshots(spark, sf0001).select("name").collect()]
    assert sum(lengths.values()) == len(names)
    summary = spark.read.parquet(str(tmp_path / "title_length_summary")).first()
    assert summary["count"] == len(names)
    assert summary["mean"] == pytest.approx(sum(n * c for n, c in lengths.items()) / len(names))
