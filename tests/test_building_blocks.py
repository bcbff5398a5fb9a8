"""Small building blocks: list helpers, vocabulary tables, top-k, verdicts."""

from __future__ import annotations

from segue.functions.lists import project_track_field, truncate_list
from segue.operators import audit
from segue.operators.continuation import neighbor_tracks
from segue.operators.entries import fill_missing_names, project_track_fields
from segue.operators.ranking import top_k
from segue.operators.vocabulary import vocabulary_table
from tests.builders import playlist, playlists_df


def test_list_helpers(spark):
    df = playlists_df(spark, [playlist(1, ["a", "b", "c"]), playlist(2, None, name="x")])
    got = {r.pid: (r.u, r.first2) for r in df.select(
        "pid", project_track_field("tracks", "track_uri").alias("u"),
        truncate_list(project_track_field("tracks", "track_uri"), 2).alias("first2")).collect()}
    assert got == {1: (["a", "b", "c"], ["a", "b"]), 2: (None, None)}
    names = {r.pid: r.name for r in fill_missing_names(df).collect()}
    assert names == {1: "", 2: "x"}
    arrays = project_track_fields(df, "track_uri", "artist_uri").where("pid = 1").first()
    assert arrays.track_uris == ["a", "b", "c"] and arrays.artist_uris == ["artist:a", "artist:b", "artist:c"]


def test_vocabulary_table_and_top_k(spark):
    terms = spark.createDataFrame([("x", 3), ("y", 9), ("z", 1)], "term string, tf long")
    assert [(r.term, r.tid) for r in vocabulary_table(terms, [("tf", False), ("term", True)]).orderBy("tid").collect()] == [
        ("y", 1), ("x", 2), ("z", 3)]
    assert [r.term for r in top_k(terms, [("tf", True)], 2).collect()] == ["z", "x"]


def test_neighbor_tracks_expands_lists(spark):
    corpus = playlists_df(spark, [playlist(1, ["a", "a", "b"]), playlist(2, ["c"])])
    neighbors = spark.createDataFrame([(9, 1, 1, 0.1), (9, 2, 2, 0.2)], "pid long, rank int, recpid long, distance double")
    got = sorted((r.recpid, r.pos, r.track_uri) for r in neighbor_tracks(neighbors, corpus).collect())
    assert got == [(1, 0, "a"), (1, 1, "a"), (1, 2, "b"), (2, 0, "c")]


def test_validation_verdict(spark):
    ok = spark.createDataFrame([(1, True), (2, True)], "pid long, ok boolean")
    assert audit.verdict(ok)
    assert not audit.verdict(ok.union(spark.createDataFrame([(3, False)], "pid long, ok boolean")))


def test_list_check_fails_on_lost_queries_and_leaked_seeds(spark):
    import pytest
    from segue.plans.continuation import check_lists
    from segue.sources import schemas
    from tests.builders import queries_df, query
    queries = queries_df(spark, [query(1, ["a"]), query(2, ["b"])])
    good = spark.createDataFrame([(1, ["x", "y"]), (2, ["z"])], schemas.RECOMMENDATIONS)
    check_lists(good, queries)
    leaked = spark.createDataFrame([(1, ["x", "a"]), (2, ["z"])], schemas.RECOMMENDATIONS)
    with pytest.raises(RuntimeError, match="1 seeds leaked"):
        check_lists(leaked, queries)
    check_lists(spark.createDataFrame([(1, ["x"]), (2, [])], schemas.RECOMMENDATIONS), queries)
    lost = spark.createDataFrame([(1, ["x"])], schemas.RECOMMENDATIONS)
    with pytest.raises(RuntimeError, match="1 queries lost"):
        check_lists(lost, queries)


def test_histogram_puts_a_bound_into_the_bucket_it_opens(spark):
    from segue.operators.profiling import histogram
    rows = histogram(spark.createDataFrame([(0,), (33,), (44,)], "v int"), "v", 20).collect()
    assert [r.bucket for r in rows if r["count"]] == [0, 15, 19]


def test_empty_list_has_no_separator_in_the_submission(spark):
    from segue.sources import schemas
    from segue.sources.sinks import submission_text
    lists = spark.createDataFrame([(7, []), (8, ["a", "b"])], schemas.RECOMMENDATIONS)
    text = submission_text(lists, "team", "a@example.org").where("section = 1").orderBy("pid").collect()
    assert [r.text for r in text] == ["7", "8, a, b"]


def test_lines_with_a_bracket_too_many_are_no_json(spark, tmp_path):
    """The lines are corrupted on purpose for this test."""
    from segue.sources.files import read_playlist_slices
    from segue.sources.slices import classify_lines
    lines = ['{"pid":1}]', '{"pid":2}', '{"pid":3},{"pid":4}', '{"pid":']
    df = spark.createDataFrame([(x,) for x in lines], "text string")
    assert {r.text: r.reason for r in classify_lines(df).collect()} == {
        lines[0]: "not_json", lines[1]: None, lines[2]: "not_json", lines[3]: "not_json"}
    (tmp_path / "slice.0-3.json").write_text("\n".join(lines))
    assert [r.pid for r in read_playlist_slices(spark, str(tmp_path)).collect()] == [2]
