"""A worked example small enough to check by hand.

Corpus 1 [a,b,c], 2 [a,b,d,d], 3 [a,c,e], 4 [d,e,f], 5 [z], 6 [g,h], 7 [a,g,h]; track
features only, min_df 2, min_terms 2, k 2, n 4, exact neighbours.  The vocabulary is
a, d, b, c, e, g, h (f and z are seen once), and the global pool is g, h.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from segue.operators import continuation as cont
from segue.plans.common import Search
from segue.plans.continuation import recommendation_lists
from tests.builders import playlist, playlists_df, queries_df, query

CORPUS = {1: "abc", 2: "abdd", 3: "ace", 4: "def", 5: "z", 6: "gh", 7: "agh"}
QUERIES = {101: "ab", 102: "dee", 103: "z", 104: "", 105: "c"}


def search(spark):
    corpus = playlists_df(spark, [playlist(p, list(t)) for p, t in CORPUS.items()])
    queries = queries_df(spark, [query(p, list(t)) for p, t in QUERIES.items()])
    return Search(spark, None, playlists=corpus, queries=queries, title=False, artists=False)


def lists(df):
    return {r.pid: r.tracks for r in df.collect()}


def test_vocabulary_order(spark):
    s = search(spark)
    assert [r.term for r in s.track_vocab.orderBy("tid").collect()] == list("adbcegh")
    assert [r.term for r in s.feature_vocab.orderBy("tid").collect()] == list("adbcegh")


def test_neighbors_and_votes(spark):
    s = search(spark)
    nb = {(r.pid, r.rank): (r.recpid, round(r.distance, 6)) for r in s.neighbors(2, exact=True).collect()}
    assert nb == {(101, 1): (1, round(1 / 3, 6)), (101, 2): (2, round(1 / 3, 6)),
                  (102, 1): (4, 0.0), (102, 2): (2, 0.75)}
    ranked = s.ranked_candidates(s.neighbors(2, exact=True))
    got = {}
    for r in ranked.orderBy("pid", "rank").collect():
        got.setdefault(r.pid, []).append((r.track_uri, r.votes))
    assert got == {101: [("a", 2), ("d", 2), ("b", 2), ("c", 1)],
                   102: [("d", 3), ("a", 1), ("b", 1), ("e", 1)]}


def test_global_exclusion(spark):
    got = lists(recommendation_lists(search(spark), k=2, n=4, exact=True))
    assert got == {101: list("dcgh"), 102: list("abgh"), 103: list("gh"), 104: list("gh"), 105: list("gh")}


def test_per_playlist_exclusion(spark):
    got = lists(recommendation_lists(search(spark), k=2, n=4, exact=True, own_backfill=True))
    assert got == {101: list("dceg"), 102: list("abcg"), 103: list("adbc"), 104: list("adbc"),
                   105: list("adbe")}


def test_shuffled_pool_keeps_the_same_tracks(spark):
    s = search(spark)
    plain = lists(recommendation_lists(s, k=2, n=4, exact=True))
    shuffled = lists(recommendation_lists(s, k=2, n=4, exact=True, shuffle_seed=3))
    again = lists(recommendation_lists(s, k=2, n=4, exact=True, shuffle_seed=3))
    assert shuffled == again
    for pid, tracks in plain.items():
        assert sorted(shuffled[pid]) == sorted(tracks)
    assert shuffled[101][:2] == ["d", "c"] and shuffled[102][:2] == ["a", "b"]


def test_query_whose_candidates_are_all_seeds_keeps_the_pool(spark):
    corpus = playlists_df(spark, [playlist(1, list("ab")), playlist(2, list("ab")), playlist(3, list("cd")),
                                  playlist(4, list("cd"))])
    queries = queries_df(spark, [query(9, list("ab")), query(8, None)])
    s = Search(spark, None, playlists=corpus, queries=queries, title=False, artists=False)
    got = lists(recommendation_lists(s, k=2, n=4, exact=True))
    assert got == {9: list("cd"), 8: list("cd")}
    seeds = cont.seed_tracks(queries)
    assert seeds.where(F.col("pid") == 8).count() == 0
