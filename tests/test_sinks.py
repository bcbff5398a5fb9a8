"""Round trips of array tables and the submission file."""

from __future__ import annotations

import glob
import os

import pytest

from segue.session import scratch_path
from segue.sources import schemas, sinks


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_neighbor_table_round_trip(spark, fmt):
    rows = [(1, [5, 3, 9]), (2, []), (3, [7])]
    df = spark.createDataFrame(rows, schemas.NEIGHBOR_TABLE)
    path = scratch_path(spark, "neighbors-test")
    sinks.write_array_table(df, path, "recpl", fmt)
    back = sinks.read_array_table(spark, path, schemas.NEIGHBOR_TABLE, "recpl", fmt)
    assert sorted((r.pid, r.recpl) for r in back.collect()) == sorted(rows)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_recommendations_round_trip(spark, fmt):
    rows = [(1, ["media:track:a", "media:track:b, with comma", 'quote "q"']), (2, [])]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    path = scratch_path(spark, "recs-test")
    sinks.write_array_table(df, path, "tracks", fmt)
    back = sinks.read_array_table(spark, path, schemas.RECOMMENDATIONS, "tracks", fmt)
    assert sorted((r.pid, r.tracks) for r in back.collect()) == sorted(rows)


def test_submission_file(spark):
    lists = spark.createDataFrame([(20, ["u3", "u4"]), (10, ["u1", "u2"])], schemas.RECOMMENDATIONS)
    lines = sinks.submission_lines(lists, "team", "me@example.org")
    path = scratch_path(spark, "submission-test")
    sinks.write_submission(lines, path)
    local = path[len("file:"):] if path.startswith("file:") else path
    files = [f for f in glob.glob(os.path.join(local, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    assert text == "team_info,main,team,me@example.org\n\n\n10, u1, u2\n20, u3, u4\n"
    assert [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()][3] == (4, "10, u1, u2")
