"""Feature bags: canonical title tokens, then track URIs, then artist URIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import non_blank_field
from segue.functions.titles import canonical_tokens


def feature_bag(name_col="name", tracks_col="tracks", title: bool = True, tracks: bool = True,
                artists: bool = True):
    """Column expression of the bag.  Empty title tokens are dropped so that an
    untitled playlist cannot share a blank "word" with others."""
    parts = []
    if title:
        parts.append(F.filter(canonical_tokens(name_col), lambda t: t != ""))
    if tracks:
        parts.append(non_blank_field(tracks_col, "track_uri"))
    if artists:
        parts.append(non_blank_field(tracks_col, "artist_uri"))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def merge_features(playlists: DataFrame, title: bool = True, tracks: bool = True,
                   artists: bool = True) -> DataFrame:
    """(pid, features) for playlists or queries (the query's list holds its seeds)."""
    return playlists.select("pid", feature_bag(title=title, tracks=tracks, artists=artists).alias("features"))
