"""Histograms, column summaries and integrity checks on built columns."""

from __future__ import annotations

import pytest

from segue.operators import profiling as prof
from tests.builders import playlist, playlists_df


def test_histogram_buckets(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.5,), (10.0,), (None,), (float("nan"),)], "v double")
    rows = prof.histogram(df, "v", 4).orderBy("bucket").collect()
    assert [(r.bucket, r.lower, r.upper, r["count"]) for r in rows] == [
        (0, 0.0, 2.5, 2), (1, 2.5, 5.0, 1), (2, 5.0, 7.5, 0), (3, 7.5, 10.0, 1)]


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r.bucket, r.lower, r.upper, r["count"]) for r in prof.histogram(const, "v", 5).collect()] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert prof.histogram(empty, "v", 5).count() == 0


def test_describe_columns(spark):
    df = spark.createDataFrame([(1, None), (3, None), (None, 7)], "a long, b long")
    got = {r.column: r for r in prof.describe_columns(df, ["a", "b"]).collect()}
    assert (got["a"]["count"], got["a"].mean, got["a"].min, got["a"].max) == (2, 2.0, 1.0, 3.0)
    assert got["a"].stddev == pytest.approx(2 ** 0.5)
    assert got["b"]["count"] == 1 and got["b"].stddev is None


def test_check_dataset_rules(spark):
    rows = [playlist(1, ["a", "b"]), playlist(1, ["a", "b"]), playlist(2, None), playlist(3, ["", " "], num_tracks=5)]
    got = {r.rule: r.violations for r in prof.check_dataset(playlists_df(spark, rows)).collect()}
    assert got == {"null_pid": 0, "duplicate_pid": 1, "null_tracks": 1, "num_tracks_mismatch": 1,
                   "blank_track_uri": 2, "bad_pos": 0}
