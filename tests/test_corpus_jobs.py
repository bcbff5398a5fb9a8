"""Jobs over the real tables checked by laws rather than reference SQL."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from segue.plans import continuation, corpus, popularity


def test_sample_size_within_bound_and_repeatable(spark, data_root_sf01):
    n = corpus.latest_playlist_snapshots(spark, data_root_sf01).count()
    f = 0.01
    first = {r.pid for r in corpus.sample_playlists(spark, data_root_sf01, f, 1).collect()}
    again = {r.pid for r in corpus.sample_playlists(spark, data_root_sf01, f, 1).collect()}
    assert first == again
    assert abs(len(first) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    other = {r.pid for r in corpus.sample_playlists(spark, data_root_sf01, 0.5, 2).collect()}
    assert abs(len(other) - n * 0.5) <= 4 * math.sqrt(n * 0.25)


def test_tail_is_the_end_of_the_curve(spark, sf001):
    curve = popularity.rank_frequency_curve(spark, sf001)
    total = curve.count()
    want = [(r["rank"], r.track_uri, r.occurrences) for r in curve.where(F.col("rank") > total - 10).orderBy("rank").collect()]
    tail = popularity.top_k_tracks(spark, sf001, k=10, end="tail")
    assert [(r["rank"], r.track_uri, r.occurrences) for r in tail.orderBy("rank").collect()] == want


def test_flagship_writes_table_and_submission(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    recs = continuation.continue_playlists(spark, sf001, out_dir=out, team="t", contact="c@example.org")
    assert recs.groupBy("pid").count().where(F.col("count") != 500).count() == 0
    text_files = [f for f in glob.glob(os.path.join(out, "submission", "part-*")) if os.path.getsize(f) > 0]
    with open(text_files[0], encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[0] == "team_info,main,t,c@example.org" and lines[1] == "" and lines[2] == ""
    pids = [int(line.split(", ")[0]) for line in lines[3:] if line]
    assert pids == sorted(pids) and len(pids) == recs.select("pid").distinct().count()
    assert all(len(line.split(", ")) == 501 for line in lines[3:] if line)


def test_sample_rows_without_key_is_a_subset(spark):
    from segue.operators.entries import sample_rows
    df = spark.range(2000).withColumnRenamed("id", "pid")
    part = sample_rows(df, None, 0.1, 3)
    rows = {r.pid for r in part.collect()}
    assert rows <= set(range(2000)) and abs(len(rows) - 200) <= 4 * (2000 * 0.1 * 0.9) ** 0.5
    keyed = {r.pid for r in sample_rows(df, "pid", 0.1, 3).collect()}
    assert keyed == {r.pid for r in sample_rows(df.repartition(7), "pid", 0.1, 3).collect()}


def test_neighbor_yield_rows_are_consistent(spark, sf0001):
    from segue.plans.search import neighbor_yield
    rows = neighbor_yield(spark, sf0001).collect()
    assert sorted((r.tables, r.strategy) for r in rows) == sorted(
        (t, s) for t in (5, 10) for s in ("random", "popular", "first"))
    queries = {r.queries for r in rows}
    assert len(queries) == 1
    for r in rows:
        assert r.searched <= r.queries and r.no_neighbors + r.full_lists <= r.queries
        assert 0 <= r.mean_neighbors <= 100
    by = {(r.tables, r.strategy): r.mean_neighbors for r in rows}
    # More tables can only add candidates: every 5-table hash pair is also a 10-table pair
    # when the parameters of the first five tables agree, which they do for one seed.
    for s in ("random", "popular", "first"):
        assert by[(10, s)] >= by[(5, s)]
