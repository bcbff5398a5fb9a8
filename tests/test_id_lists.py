"""Lists of ids and the votes counted from them.  All playlists are made up."""

from __future__ import annotations

import random

import pytest

from segue.operators import continuation as cont
from segue.operators import set_blocks
from segue.operators import vocabulary as voc
from segue.operators.id_lists import id_lists
from segue.operators.voting import ranked_votes
from tests.builders import playlist, playlists_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ids_of_each_playlist_in_order(spark):
    pairs = spark.createDataFrame([(7, 3), (-2, 5), (7, 1), (7, 3), (2 ** 40, 0)], "pid long, tid int").repartition(3)
    assert {r.pid: r.ids for r in id_lists(pairs).collect()} == {7: [1, 3, 3], -2: [5], 2 ** 40: [0]}
    assert {r.pid: r.ids for r in id_lists(pairs, distinct=True).collect()} == {7: [1, 3], -2: [5], 2 ** 40: [0]}
    assert id_lists(pairs.where("pid = 0")).collect() == []


def test_index_sets_keep_no_buffer_for_each_playlist(spark):
    bags = spark.createDataFrame([(1, ["b", "a", "b", "x"]), (2, ["x"])], "pid long, features array<string>")
    sets = voc.index_sets(bags, spark.createDataFrame([("a", 1), ("b", 2)], "term string, tid int"))
    assert [tuple(r) for r in sets.collect()] == [(1, [0, 1])]
    assert "Aggregate" not in plan(sets) and "SortMergeJoin" not in plan(sets)


@pytest.mark.parametrize("limit", [None, 4])
def test_votes_from_lists_equal_those_of_a_table(spark, limit):
    rng = random.Random(5)
    corpus = playlists_df(spark, [playlist(p, [f"t{min(int(rng.expovariate(0.1)), 60)}" for _ in range(rng.randrange(1, 30))]) for p in range(40)])
    vocab = spark.createDataFrame([(f"t{i}", i + 1) for i in range(45)], "term string, tid int")
    neighbors = spark.createDataFrame([(q, p) for q in range(90, 100) for p in rng.sample(range(40), 5)], "pid long, recpid long")
    seeds = spark.createDataFrame([(q, f"t{t}") for q in range(90, 97) for t in rng.sample(range(45), 6)] + [(5, "t1")], "pid long, track_uri string")
    votes = cont.remove_seeds(cont.votes_from_counts(neighbors, cont.playlist_track_counts(corpus)), seeds)
    want = cont.rank_candidates(votes, vocab, limit).select("pid", "rank", "tid", "votes")
    entries = corpus.selectExpr("pid", "explode(tracks.track_uri) AS term").join(vocab, "term").select("pid", "tid")
    own = id_lists(seeds.withColumnRenamed("track_uri", "term").join(vocab, "term").select("pid", "tid")).toDF("pid", "tids")
    got = ranked_votes(neighbors, id_lists(entries).toDF("recpid", "tids"), own, limit)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert "Window" not in plan(got)


@pytest.mark.parametrize("k", [1, 3, 50])
def test_nearest_sets_of_several_blocks(spark, monkeypatch, k):
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 25)
    rng = random.Random(k)
    sets = {p: {min(int(rng.expovariate(0.2)), 30) for _ in range(rng.randrange(1, 12))} for p in range(90)}
    df = spark.createDataFrame([(p, sorted(s)) for p, s in sets.items()], "pid long, items array<int>")
    got = set_blocks.nearest_sets(df, df, k, exclude_self=True)
    want = []
    for p, a in sets.items():
        near = sorted((1.0 - len(a & b) / len(a | b), q) for q, b in sets.items() if q != p and a & b)[:k]
        want += [(p, i, q, d) for i, (d, q) in enumerate(near, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert "Aggregate" not in plan(got)
