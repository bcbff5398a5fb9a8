"""Helpers for track lists (arrays of track structs) and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segue.functions.titles import WHITESPACE_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when a value is null or empty after trimming whitespace."""
    c = _col(c)
    return c.isNull() | c.rlike(f"^{WHITESPACE_CLASS}*$")


def non_blank_field(tracks, field: str) -> Column:
    """The given field of every entry, in list order, blanks removed (null list -> [])."""
    # Taken from the whole array at once, the field is the only one that is read.
    return F.filter(F.coalesce(_col(tracks)[field], F.array()), lambda v: ~is_blank(v))


def list_length(tracks) -> Column:
    """Entries in a list; a null list has length 0."""
    return F.coalesce(F.size(_col(tracks)), F.lit(0)).cast("int")


def ngrams(values, n: int) -> Column:
    """Consecutive n-grams of an array joined by single spaces (shorter lists give [])."""
    arr = F.coalesce(_col(values), F.array())
    count = F.size(arr) - n + 1
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(arr, i + 1, n), " "))


def project_track_field(tracks, field: str) -> Column:
    """The struct array as one parallel array of a field, e.g. all track URIs."""
    return _col(tracks)[field]


def truncate_list(c, n: int = 500) -> Column:
    """The first n entries of an array."""
    return F.slice(_col(c), 1, n)
