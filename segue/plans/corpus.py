"""Corpus and query-set profiles: snapshots, entries, titles, statistics, checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.lists import is_blank, list_length
from segue.functions.titles import canonical_tokens, clean_title, count_tokens
from segue.operators import entries as ent
from segue.operators import profiling as prof
from segue.operators.popularity import frequent_values
from segue.plans.common import load_corpus, load_queries, track_vocabulary
from segue.session import scratch_path
from segue.sources import tables

NUMERIC_COLUMNS = ["num_tracks", "num_albums", "num_artists", "num_followers", "num_edits", "duration_ms",
                   "list_length"]


def latest_playlist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per pid, its newest snapshot, columns unchanged."""
    return load_corpus(spark, data_dir)


def flatten_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corpus list entry with its 0-based place and track fields."""
    return ent.flatten_playlists(load_corpus(spark, data_dir))


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct track and artist records with names as stored."""
    return ent.entity_catalog(load_corpus(spark, data_dir))


def lookup_playlists(spark: SparkSession, data_dir: str, pids=(0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 5, -1)) -> DataFrame:
    """Corpus rows of the listed pids (repeats and unknown ids allowed)."""
    return ent.lookup_playlists(load_corpus(spark, data_dir), pids)


def sample_playlists(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """Seeded sample of corpus playlists without replacement."""
    return ent.sample_playlists(load_corpus(spark, data_dir), fraction, seed)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: playlists, entries, distinct tracks / artists / albums, mean length.

    Equal combinations of track, artist and album are counted together first, before any shuffle.
    The three distinct counts then read each combination once, and not every entry.
    """
    uris = F.arrays_zip("tracks.track_uri", "tracks.artist_uri", "tracks.album_uri")
    # posexplode_outer keeps playlists with null or empty lists (pos is null there).
    flat = load_corpus(spark, data_dir).select("pid", F.posexplode_outer(uris).alias("pos", "t")).select("pid", "pos", "t.*")
    kinds = ["track_uri", "artist_uri", "album_uri"]
    begins = F.col("pid").isNotNull() & (F.coalesce("pos", F.lit(0)) == 0)
    combined = flat.groupBy(*kinds).agg(F.count_if(begins).alias("playlists"), F.count("pos").alias("entries"))
    figures = combined.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("playlists", "entries")),
                           *(F.count_distinct(F.when(~is_blank(c), F.col(c))).alias(c[:-4] + "s") for c in kinds))
    return figures.select("playlists", "entries", "tracks", "artists", "albums",
                          F.try_divide(F.col("entries").cast("double"), F.col("playlists").cast("double")).alias("mean_length"))


def check_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity violations of the raw (not de-duplicated) corpus, one row per rule."""
    return prof.check_dataset(tables.read_playlists(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str, columns=tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """count / mean / sample stddev / min / max of numeric corpus columns."""
    corpus = load_corpus(spark, data_dir).withColumn("list_length", list_length("tracks"))
    return prof.describe_columns(corpus, list(columns))


def value_histogram(spark: SparkSession, data_dir: str, column: str = "list_length", buckets: int = 20) -> DataFrame:
    """Equal-width histogram of a numeric corpus column, empty buckets included."""
    corpus = load_corpus(spark, data_dir).withColumn("list_length", list_length("tracks"))
    return prof.histogram(corpus, column, buckets)


def _titled(spark, data_dir):
    corpus = load_corpus(spark, data_dir).select("pid", "name", F.lit("corpus").alias("source"))
    queries = load_queries(spark, data_dir).select("pid", "name", F.lit("query").alias("source"))
    return corpus.unionByName(queries)


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, source, name, clean) for corpus and query titles."""
    return _titled(spark, data_dir).select("pid", "source", "name", clean_title("name").alias("clean"))


def canonical_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, source, tokens): cleaned, lower-cased, split, stop words removed."""
    return _titled(spark, data_dir).select("pid", "source", canonical_tokens("name").alias("tokens"))


def title_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per query title before and after cleaning (spaced-out titles shrink)."""
    q = load_queries(spark, data_dir)
    return q.select("pid", "name", count_tokens("name").cast("int").alias("tokens_before"),
                    count_tokens(clean_title("name")).cast("int").alias("tokens_after"))


def title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus playlists per canonical token list."""
    corpus = load_corpus(spark, data_dir)
    return (corpus.select(canonical_tokens("name").alias("tokens")).groupBy("tokens")
            .agg(F.count(F.lit(1)).cast("long").alias("playlists")))


def title_length_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(n_tokens, playlists): how many words corpus titles have, as stored.

    Count, mean, deviation, least and most words are written to ``title_length_summary`` in ``out_dir``.
    """
    lengths = load_corpus(spark, data_dir).select(count_tokens("name").cast("int").alias("n_tokens"))
    n = F.col("n_tokens")
    lengths.agg(F.count(n).alias("count"), F.avg(n).alias("mean"), F.stddev_samp(n).alias("stddev"), F.min(n).alias("min"),
                F.max(n).alias("max")).write.parquet(os.path.join(out_dir or scratch_path(spark, "titles"), "title_length_summary"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("playlists"))


def frequent_titles(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Titles (exact strings) held by at least ``support`` of corpus playlists, counted exactly."""
    return frequent_values(load_corpus(spark, data_dir), "name", support).withColumnRenamed("rows", "playlists")


def title_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty and blank titles in corpus and query set."""
    return (prof.title_null_profile(load_corpus(spark, data_dir), "corpus")
            .unionByName(prof.title_null_profile(load_queries(spark, data_dir), "query")))


def challenge_checks(queries: DataFrame) -> DataFrame:
    """Per query: seeds, title presence, seed order and consistency of the declared counts."""
    n = list_length("tracks")
    pos = F.transform(F.coalesce("tracks", F.array()), lambda t: t["pos"])
    in_order = F.when(n == 0, F.lit(True)).otherwise(
        F.coalesce(pos == F.sequence(F.lit(0).cast("long"), (n - 1).cast("long")), F.lit(False)))
    increasing = F.when(n <= 1, F.lit(True)).otherwise(
        F.coalesce(F.forall(F.sequence(F.lit(1), n - 1), lambda i: F.element_at(pos, i + 1) > F.element_at(pos, i)),
                   F.lit(False)))
    below = F.coalesce(F.forall(pos, lambda p: p < F.col("num_tracks")), F.lit(False))
    has_title = F.col("name").isNotNull() & ~is_blank("name")
    valid = F.coalesce((F.col("num_tracks") == F.col("num_samples") + F.col("num_holdouts"))
                       & (n == F.col("num_samples")) & increasing & below, F.lit(False))
    return queries.select("pid", "name", "num_samples", "num_holdouts", "num_tracks",
                          n.alias("n_seeds"), has_title.alias("has_title"),
                          (~in_order).alias("random_order"), valid.alias("valid"))


def read_challenge_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query playlists read with the declared schema and checked against their counts."""
    return challenge_checks(load_queries(spark, data_dir))


def challenge_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries per kind (seed count, title, seed order) with seed and hold-out figures."""
    queries = load_queries(spark, data_dir)
    kinds = challenge_checks(queries).select("pid", "num_samples", "has_title", "random_order", "num_holdouts")
    vocab = track_vocabulary(load_corpus(spark, data_dir)).select(F.col("term").alias("track_uri"),
                                                                 F.lit(True).alias("_in"))
    seed_entries = (queries.select("pid", F.explode(F.col("tracks.track_uri")).alias("track_uri"))
                    .where(~is_blank("track_uri")).join(vocab, "track_uri", "left"))
    per_query = seed_entries.groupBy("pid").agg(
        F.count(F.lit(1)).alias("_entries"), F.count_if(F.col("_in").isNotNull()).alias("_hits"),
        F.count_distinct("track_uri").alias("_distinct"))
    joined = kinds.join(per_query, "pid", "left")
    return joined.groupBy("num_samples", "has_title", "random_order").agg(
        F.count(F.lit(1)).cast("long").alias("queries"),
        F.avg(F.coalesce("_distinct", F.lit(0)).cast("double")).alias("mean_distinct_seeds"),
        F.try_divide(F.sum("_hits").cast("double"), F.sum("_entries").cast("double")).alias("seeds_in_vocab"),
        F.avg(F.col("num_holdouts").cast("double")).alias("mean_holdouts"))


def distinct_seed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seed tracks per query with their repeat counts."""
    from segue.operators.continuation import seed_copies
    return seed_copies(load_queries(spark, data_dir))
