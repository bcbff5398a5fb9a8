"""Small hand-built tables in the declared schemas (all values made up for the tests)."""

from __future__ import annotations

from segue.sources import schemas


def track(pos, uri, artist=None):
    return (pos, uri, f"name {uri}" if uri else None, artist or (f"artist:{uri}" if uri else None),
            "Artist", f"album:{uri}" if uri else None, "Album", 1000)


def playlist(pid, uris, name=None, modified_at=1, slice_="slice.0-9.json", num_tracks=None):
    tracks = None if uris is None else [track(i, u) for i, u in enumerate(uris)]
    n = num_tracks if num_tracks is not None else (len(uris) if uris is not None else 0)
    return (pid, name, "false", modified_at, n, n, n, 0, 1, 1000, None, tracks, slice_)


def query(pid, uris, name=None, holdouts=10):
    tracks = [track(i, u) for i, u in enumerate(uris or [])]
    return (pid, name, holdouts, len(tracks), len(tracks) + holdouts, tracks)


def playlists_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYLIST)


def queries_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CHALLENGE)
