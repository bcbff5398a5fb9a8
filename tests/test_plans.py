"""Plan shape: the jobs run inside the JVM (no Python evaluation), filters and
projections reach the scan, and no job forms a Cartesian product."""

from __future__ import annotations

import pytest

from segue.plans import continuation, corpus, popularity, search, vectors

JOBS = [continuation.hot_tracks, continuation.backfill_pool, popularity.track_popularity,
        popularity.ngram_popularity, vectors.fit_feature_vocabulary, search.batch_neighbors,
        search.exact_neighbor_playlists, corpus.canonical_title_tokens, corpus.dataset_stats]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(popularity.track_popularity(spark, sf0001))
    assert "ReadSchema" in text and "description" not in text.split("ReadSchema")[1].split("\n")[0]
