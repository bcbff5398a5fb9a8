"""Streams over delivered files lose and repeat nothing.  All playlists are made up."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from segue.operators.snapshots import newest_first, precedence
from segue.sources import schemas
from segue.streaming import ingest, popularity


def deliver(folder, name, playlists):
    folder.mkdir(exist_ok=True)
    lines = [json.dumps({"pid": pid, "modified_at": at, "tracks": [{"track_uri": t} for t in tracks]}) for pid, at, tracks in playlists]
    (folder / name).write_text("".join(line + "\n" for line in [*lines, "{broken"]))


def start(spark, tmp_path):
    rows = [(1, 10, ["a", "a", "b"]), (2, 10, ["a"]), (3, 10, ["c"])]
    corpus = spark.createDataFrame(rows, "pid long, modified_at long, uris array<string>")
    tracks = F.transform("uris", lambda u: F.struct(*(u.alias(f.name) if f.name == "track_uri" else F.lit(None).cast(f.dataType).alias(f.name)
                                                      for f in schemas.TRACK.fields)))
    values = {"pid": F.col("pid"), "modified_at": F.col("modified_at"), "tracks": tracks, "slice": F.lit("s")}
    state = str(tmp_path / "state")
    popularity.initialise(spark, corpus.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                                 for f in schemas.PLAYLIST.fields)), state)
    return {pid: tracks for pid, _, tracks in rows}, state


def expected(playlists):
    lists = playlists.values()
    occurrences = Counter(t for tracks in lists for t in tracks)
    return {(t, n, sum(t in tracks for tracks in lists)) for t, n in occurrences.items()}


def counted(spark, state):
    return {tuple(r) for r in popularity.read_popularity(spark, state).collect()}


def run(spark, tmp_path, landing, state, checkpoint):
    popularity.start_popularity_stream(spark, str(tmp_path / landing), state, str(tmp_path / checkpoint)).awaitTermination()


def test_popularity_with_new_checkpoints(spark, tmp_path):
    now, state = start(spark, tmp_path)
    assert counted(spark, state) == expected(now)
    deliver(tmp_path / "one", "a.json", [(1, 20, ["b"]), (2, 5, ["z"]), (4, 1, ["d", "d"])])
    run(spark, tmp_path, "one", state, "first")
    now |= {1: ["b"], 4: ["d", "d"]}
    assert counted(spark, state) == expected(now)
    # Another folder and checkpoint: its first batch has the same number as the one before.
    deliver(tmp_path / "two", "b.json", [(1, 30, ["b", "c"]), (3, 30, [])])
    run(spark, tmp_path, "two", state, "second")
    now |= {1: ["b", "c"], 3: []}
    assert counted(spark, state) == expected(now)
    # All files again, in a new checkpoint, change nothing; neither does a new generation.
    run(spark, tmp_path, "one", state, "third")
    assert counted(spark, state) == expected(now)
    old = popularity.compact(spark, state)
    assert old.endswith("0-1") and counted(spark, state) == expected(now)
    deliver(tmp_path / "two", "c.json", [(4, 2, ["a"])])
    run(spark, tmp_path, "two", state, "second")
    now |= {4: ["a"]}
    assert counted(spark, state) == expected(now)
    merged = {r.pid: [t.track_uri for t in r.tracks] for r in popularity.read_merged(spark, state).collect()}
    assert merged == now


def test_batch_writes_only_its_changes(spark, tmp_path):
    _, state = start(spark, tmp_path)
    schema = "file string, line_no int, text string"
    line = json.dumps({"pid": 2, "modified_at": 20, "tracks": [{"track_uri": "q"}]})
    batch = spark.createDataFrame([("x.json", 1, line), ("x.json", 2, line)], schema)
    for _ in range(2):  # the second time adds nothing
        popularity.merge_batch(spark, batch, state)
        changes = spark.read.schema(schemas.CHANGES).parquet(f"{state}/0-1/changes").collect()
        assert [(r.pid, r.replaced) for r in changes] == [(2, ["a"])]


def test_ingest_with_new_checkpoints(spark, tmp_path):
    out = str(tmp_path / "out")
    for n, (landing, name) in enumerate([("one", "b.json"), ("two", "a.json"), ("one", "b.json")]):
        deliver(tmp_path / landing, name, [(1, 1, ["a"]), (ord(name[0]), 1, ["b"])])
        ingest.start_ingest_stream(spark, str(tmp_path / landing), out, str(tmp_path / f"checkpoint{n}")).awaitTermination()
    found = {(r.pid, r.file, r.line_no) for r in ingest.read_ingested(spark, out).collect()}
    assert found == {(1, "a.json", 1), (97, "a.json", 2), (98, "b.json", 2)}
    assert sorted(tuple(r)[:3] for r in ingest.read_quarantine(spark, out).collect()) == [("a.json", 3, "not_json"), ("b.json", 3, "not_json")]


def test_precedence_is_the_order_of_an_upsert(spark):
    rows = [(at, src, f"{src}{n}" if src else None, n if src else None) for at in (None, 1, 2, -5) for src in (0, 1) for n in (1, 2)]
    table = spark.createDataFrame(rows, "modified_at long, _src int, _file string, _line int")
    assert table.orderBy(*newest_first()).collect() == table.orderBy(precedence()).collect()


def test_waiting_files_share_a_batch(spark, tmp_path):
    now, state = start(spark, tmp_path)
    for n in range(6):
        deliver(tmp_path / "many", f"{n}.json", [(1, 20 + n, ["b"] * n), (10 + n, 1, ["d"])])
    query = popularity.start_popularity_stream(spark, str(tmp_path / "many"), state, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    assert counted(spark, state) == expected(now | {1: ["b"] * 5} | {10 + n: ["d"] for n in range(6)})
