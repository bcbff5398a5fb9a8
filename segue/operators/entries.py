"""Row-per-entry views of the corpus and simple playlist lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import is_blank

TRACK_FIELDS = ["track_uri", "track_name", "artist_uri", "artist_name", "album_uri", "album_name",
                "duration_ms"]


def flatten_playlists(corpus: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per list entry: pid, 0-based list position ``pos`` and the track fields.

    ``pos`` is the place in the list, not the stored ``pos`` field.  Null and empty
    lists produce no rows; repeated tracks produce one row each.
    """
    exploded = corpus.select("pid", *keep, F.posexplode("tracks").alias("pos", "t"))
    return exploded.select("pid", *keep, F.col("pos").cast("int").alias("pos"),
                           *[F.col("t")[f].alias(f) for f in TRACK_FIELDS])


def entity_catalog(corpus: DataFrame) -> DataFrame:
    """Distinct (uri, name) records for tracks and artists, names as stored."""
    flat = corpus.select(F.explode("tracks").alias("t")).select("t.*")
    tracks = (flat.where(~is_blank("track_uri"))
              .select(F.lit("track").alias("kind"), F.col("track_uri").alias("uri"),
                      F.col("track_name").alias("name"), "artist_name").distinct())
    artists = (flat.where(~is_blank("artist_uri"))
               .select(F.lit("artist").alias("kind"), F.col("artist_uri").alias("uri"),
                       F.col("artist_name").alias("name"),
                       F.lit(None).cast("string").alias("artist_name")).distinct())
    return tracks.unionByName(artists)


def lookup_playlists(corpus: DataFrame, pids) -> DataFrame:
    """Rows of the given playlist ids (repeats and unknown ids are harmless)."""
    wanted = sorted({int(p) for p in pids})
    return corpus.where(F.col("pid").isin(wanted))


def sample_playlists(corpus: DataFrame, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """Seeded Bernoulli sample by a hash of (seed, pid): independent of partitioning,
    so the same seed on the same corpus always keeps the same playlists."""
    return sample_rows(corpus, "pid", fraction, seed)


def fill_missing_names(df: DataFrame) -> DataFrame:
    """A null title becomes the empty string."""
    return df.fillna({"name": ""})


def project_track_fields(df: DataFrame, *fields: str) -> DataFrame:
    """pid plus one parallel array per track field (track_uri -> track_uris ...)."""
    return df.select("pid", *[F.col("tracks")[f].alias(f + "s") for f in fields])


def sample_rows(df: DataFrame, key: str | None = None, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """Seeded sample without replacement.  With a key the choice is a hash of
    (seed, key), so it does not depend on partitioning; without one, Spark's sample."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(u < F.lit(int(round(fraction * scale))))
