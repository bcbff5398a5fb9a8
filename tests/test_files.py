"""File sources: slice files in name order, the challenge document, manifests."""

from __future__ import annotations

import hashlib
import json
import os

import pytest
from pyspark.sql import types as T

from segue.session import scratch_path
from segue.sources import files


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def playlist_line(pid):
    # Made-up playlist record in the delivered format.
    return json.dumps({"pid": pid, "name": f"list {pid}", "modified_at": 1, "num_tracks": 1,
                       "tracks": [{"pos": 0, "track_uri": f"media:track:{pid}"}]})


def test_read_playlist_slices_in_name_order(spark):
    folder = local(scratch_path(spark, "slices"))
    write(folder, "slice.2-3.json", playlist_line(2) + "\n" + playlist_line(3) + "\n")
    write(folder, "slice.0-1.json", playlist_line(0) + "\n" + playlist_line(1) + "\n")
    write(folder, "notes.txt", "not a slice")
    all_rows = files.read_playlist_slices(spark, folder)
    assert sorted(r.pid for r in all_rows.collect()) == [0, 1, 2, 3]
    first = files.read_playlist_slices(spark, folder, max_files=1)
    assert {(r.pid, r.slice) for r in first.collect()} == {(0, "slice.0-1.json"), (1, "slice.0-1.json")}
    empty = local(scratch_path(spark, "empty-slices"))
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        files.read_playlist_slices(spark, empty)


def test_read_challenge_document(spark):
    folder = local(scratch_path(spark, "challenge"))
    doc = {"date": "x", "playlists": [
        {"pid": 5, "name": "road", "num_holdouts": 3, "num_samples": 1, "num_tracks": 4,
         "tracks": [{"pos": 0, "track_uri": "media:track:a"}]},
        {"pid": 6, "num_holdouts": 10, "num_samples": 0, "num_tracks": 10, "tracks": []}]}
    write(folder, "challenge_set.json", json.dumps(doc, indent=2))
    rows = {r.pid: r for r in files.read_challenge_json(spark, os.path.join(folder, "challenge_set.json")).collect()}
    assert rows[5].name == "road" and rows[5].tracks[0].track_uri == "media:track:a"
    assert rows[6].name is None and rows[6].tracks == []


def test_parse_json_records_explodes(spark):
    df = spark.createDataFrame([('[1, 2]',), ('[{"b": 1, "c": 2}, {"b": 1, "c": 2}]',)], "j string")
    ints = files.parse_json_records(df.limit(1), "j", T.ArrayType(T.LongType()), explode=True)
    assert [r.j for r in ints.collect()] == [1, 2]
    structs = files.parse_json_records(df.where("j like '%b%'"), "j", "array<struct<b:bigint,c:bigint>>", explode=True)
    assert [(r.j.b, r.j.c) for r in structs.collect()] == [(1, 2), (1, 2)]


def test_file_checksums_against_md5sum_manifest(spark):
    folder = local(scratch_path(spark, "delivery"))
    write(folder, "a.json", "line one\nline two\n")
    write(folder, "b.json", "corrupt\n")
    write(folder, "c.json", "unlisted\n")
    good = hashlib.md5(b"line one\nline two\n").hexdigest()
    write(folder + "-manifest", "md5sums.txt",
          f"{good}  data/a.json\n{'0' * 32}  data/b.json\n{'1' * 32}  data/missing.json\n")
    manifest = files.read_md5_manifest(spark, os.path.join(folder + "-manifest", "md5sums.txt"))
    got = {r.file: r.status for r in files.verify_file_checksums(spark, folder, manifest).collect()}
    assert got == {"a.json": "ok", "b.json": "mismatch", "c.json": "unlisted", "missing.json": "missing"}
