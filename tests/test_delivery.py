"""Delivered JSON lines: validation reasons, ingest laws, checksums and upserts."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from segue.operators.snapshots import upsert_counts, upsert_snapshots
from segue.sources import schemas, slices
from segue.sources.tables import read_slice_lines
from tests.builders import playlist, playlists_df

# Made-up delivery lines covering each validity rule.
GOOD = {"pid": 7, "name": "road trip", "collaborative": "false", "modified_at": 100, "num_tracks": 1,
        "tracks": [{"pos": 0, "track_uri": "media:track:x", "track_name": "X", "artist_uri": "media:artist:y",
                    "artist_name": "Y", "album_uri": "media:album:z", "album_name": "Z", "duration_ms": 5}]}
LINES = [
    ("d.0.json", 1, json.dumps(GOOD), None),
    ("d.0.json", 2, json.dumps(GOOD), None),                                   # exact repeat
    ("d.0.json", 3, json.dumps({**GOOD, "name": "ré"}, ensure_ascii=True), None),
    ("d.1.json", 1, json.dumps({**GOOD, "name": "ré"}, ensure_ascii=False), None),  # same decoded value
    ("d.1.json", 2, json.dumps(GOOD)[:30], "not_json"),                        # cut short
    ("d.1.json", 3, json.dumps(GOOD) + ",", "not_json"),                        # trailing comma
    ("d.1.json", 4, "", "not_json"),
    ("d.1.json", 5, "[1, 2]", "not_json"),
    ("d.1.json", 6, json.dumps({k: v for k, v in GOOD.items() if k != "pid"}), "missing_pid"),
    ("d.1.json", 7, json.dumps({**GOOD, "pid": None}), "missing_pid"),
    ("d.1.json", 8, json.dumps({**GOOD, "pid": "7"}), "bad_type"),
    ("d.1.json", 9, json.dumps({**GOOD, "pid": 7.5}), "bad_type"),
    ("d.1.json", 10, json.dumps({**GOOD, "num_tracks": "1"}), "bad_type"),
    ("d.1.json", 11, json.dumps({**GOOD, "name": 5}), "bad_type"),
    ("d.1.json", 12, json.dumps({**GOOD, "tracks": [{"pos": "0"}]}), "bad_type"),
    ("d.1.json", 13, json.dumps({"pid": 8, "extra": [1]}), None),               # unknown field, absent ones
    ("d.2.json", 1, '{"pid": 9, "x": {"a": 1, "a": 2}, "x": 3}', None),         # keys repeat in unknown fields
    ("d.2.json", 2, '{"pid": "9", "pid": 10, "tracks": [{"pos": "1", "pos": 4, "y": {"a": 1, "a": 2}}]}', None),  # the last one counts
    ("d.2.json", 3, '{"pid": 9, "pid": null}', "missing_pid"),
    ("d.2.json", 4, '{"pid": {"a": 1, "a": 2}}', "bad_type"),
    ("d.2.json", 5, '{"tracks": 5}', "missing_pid"),
    ("d.2.json", 6, '{"pid": 9, "tracks": {"pos": 1}}', "bad_type"),
    ("d.2.json", 7, '{"pid": 9, "tracks": [null]}', "bad_type"),
    ("d.2.json", 8, '{"pid": 9, "tracks": [{"pos": 1}, 2]}', "bad_type"),
    ("d.2.json", 9, '{"pid": 9}, "w": {"a": 1}', "not_json"),                   # goes on behind the object
    ("d.2.json", 10, '{"pid": 9}}', "not_json"),
    ("d.2.json", 11, '{"pid": 9}]', "not_json"),
    ("d.2.json", 12, "{'pid': 9}", "not_json"),
    ("d.2.json", 13, '{"pid": 9, "x": NaN}', "not_json"),
    ("d.2.json", 14, "null", "not_json"),
]


def lines_df(spark):
    return spark.createDataFrame([r[:3] for r in LINES], schemas.SLICE_LINES)


def test_reasons(spark):
    got = {(r.file, r.line_no): r.reason for r in slices.classify_lines(lines_df(spark)).collect()}
    assert got == {(f, n): reason for f, n, _, reason in LINES}


def test_ingest_keeps_first_copy_and_obeys_the_count_law(spark):
    playlists, bad, classified = slices.ingest_lines(lines_df(spark))
    kept = {(r.file, r.line_no) for r in playlists.collect()}
    assert kept == {("d.0.json", 1), ("d.0.json", 3), ("d.1.json", 13), ("d.2.json", 1), ("d.2.json", 2)}
    counts = slices.ingest_counts(classified).first()
    assert counts.read == len(LINES)
    assert counts.valid + counts.repeated + counts.quarantined == counts.read
    assert (counts.valid, counts.repeated, counts.quarantined) == (5, 2, 23)
    assert bad.count() == 23
    assert playlists.where("pid = 10").first().tracks[0].pos == 4
    row = playlists.where(F.col("pid") == 8).first()
    assert row.name is None and row.tracks is None


def test_checksums(spark):
    lines = spark.createDataFrame([("a.json", 2, "second"), ("a.json", 1, "first"), ("b.json", 1, "x"),
                                   ("c.json", 1, "y")], schemas.SLICE_LINES)
    good = hashlib.md5(b"first\nsecond\n").hexdigest()
    manifest = spark.createDataFrame([("a.json", good.upper()), ("b.json", "0" * 32), ("m.json", "1" * 32)],
                                     schemas.SLICE_MANIFEST)
    report = slices.verify_checksums(lines, manifest)
    got = {r.file: (r.status, r.actual_md5) for r in report.collect()}
    assert got["a.json"] == ("ok", good)
    assert got["b.json"][0] == "mismatch" and got["m.json"] == ("missing", None) and got["c.json"][0] == "unlisted"
    assert slices.checksum_verdict(report) == "FAILED"
    assert slices.checksum_verdict(report.where(F.col("file") == "a.json")) == "OK"


def test_checksums_on_tables(spark, sf001):
    import duckdb
    lines = read_slice_lines(spark, sf001)
    got = {r.file: r.actual_md5 for r in slices.file_checksums(lines).collect()}
    con = duckdb.connect()
    rows = con.sql(f"SELECT file, text FROM '{sf001}/slice_lines.parquet' ORDER BY file, line_no").fetchall()
    by_file = {}
    for f, t in rows:
        by_file.setdefault(f, []).append(t)
    for f, texts in by_file.items():
        assert got[f] == hashlib.md5("".join(t + "\n" for t in texts).encode("utf-8")).hexdigest()


def delivered(spark, rows):
    return spark.createDataFrame(rows, schemas.INGESTED)


def ingested_row(pid, modified_at, file, line_no, uris=("n",)):
    p = playlist(pid, list(uris), modified_at=modified_at)
    return p[:-1] + (file, line_no)


def test_upsert_rules_and_idempotence(spark):
    corpus = playlists_df(spark, [playlist(1, ["a"], modified_at=10), playlist(1, ["a"], modified_at=10),
                                  playlist(2, ["b"], modified_at=10), playlist(3, ["c"], modified_at=10)])
    new = delivered(spark, [ingested_row(1, 20, "f2", 1, "x"), ingested_row(1, 20, "f1", 9, "y"),
                            ingested_row(2, 5, "f1", 1), ingested_row(3, 10, "f1", 2),
                            ingested_row(4, 1, "f3", 1)])
    merged = upsert_snapshots(corpus, new)
    got = {r.pid: (r.modified_at, r.slice, [t.track_uri for t in r.tracks]) for r in merged.collect()}
    assert got == {1: (20, "f1", ["y"]), 2: (10, "slice.0-9.json", ["b"]), 3: (10, "slice.0-9.json", ["c"]),
                   4: (1, "f3", ["n"])}
    c = upsert_counts(corpus, new).first()
    assert (c.inserted, c.updated, c.stale) == (1, 1, 3)
    twice = upsert_snapshots(merged, new)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
