"""Popularity, long-tail and n-gram statistics of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators import popularity as pop
from segue.operators.companions import similar_items
from segue.operators.ranking import global_row_number
from segue.plans.common import load_corpus

KINDS = ("track", "artist", "bigram")


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(track_uri, occurrences, playlists) for every corpus track."""
    return pop.item_popularity(load_corpus(spark, data_dir), "track_uri")


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(artist_uri, occurrences, playlists, tracks) for every corpus artist."""
    return pop.artist_popularity(load_corpus(spark, data_dir))


def _per_kind(corpus, fn, kinds=KINDS):
    parts = [fn(pop.occurrence_counts(corpus, kind)).select(F.lit(kind).alias("kind"), "*") for kind in kinds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def singleton_share(spark: SparkSession, data_dir: str, below: int = 2) -> DataFrame:
    """Items seen fewer than ``below`` times, per kind, and their share."""
    return _per_kind(load_corpus(spark, data_dir), lambda c: pop.singleton_share(c, below))


def frequency_of_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, r, items): items occurring exactly r times."""
    return _per_kind(load_corpus(spark, data_dir), pop.frequency_of_frequencies)


def head_mass(spark: SparkSession, data_dir: str, k: int = 10000) -> DataFrame:
    """Sum, extremes, mean and share of the k largest track and bigram counts."""
    return _per_kind(load_corpus(spark, data_dir), lambda c: pop.head_mass(c, k), ("track", "bigram"))


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, top, items, slope, intercept, r_squared): how well a power law describes each kind's popularity."""
    return _per_kind(load_corpus(spark, data_dir), pop.power_law, ("track", "album", "artist", "bigram"))


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(track_uri, rank, similar_uri, shared, distance): the k tracks that most often share each track's playlists."""
    lists = load_corpus(spark, data_dir).select("pid", F.col("tracks.track_uri").alias("items"))
    return similar_items(lists, k=k).select(F.col("item").alias("track_uri"), "rank", F.col("similar").alias("similar_uri"), "shared", "distance")


def rank_frequency_curve(spark: SparkSession, data_dir: str, lo: int = 1, hi: int | None = None) -> DataFrame:
    """(rank, track_uri, occurrences, log_rank, log_count) for ranks in [lo, hi]."""
    counts = pop.item_popularity(load_corpus(spark, data_dir), "track_uri").select("track_uri", "occurrences")
    ranked = pop.rank_frequency(counts, "track_uri")
    keep = F.col("rank") >= lo
    if hi is not None:
        keep = keep & (F.col("rank") <= hi)
    return ranked.where(keep).select("rank", "track_uri", "occurrences",
                                     F.log10(F.col("rank").cast("double")).alias("log_rank"),
                                     F.log10(F.col("occurrences").cast("double")).alias("log_count"))


def top_k_tracks(spark: SparkSession, data_dir: str, k: int = 10, end: str = "head") -> DataFrame:
    """The k most popular (head) or least popular (tail) tracks with their ranks.

    A top-k sort keeps only k rows per task; the tail's ranks count back from the
    number of tracks.
    """
    counts = pop.item_popularity(load_corpus(spark, data_dir), "track_uri").select("track_uri", "occurrences")
    if end == "head":
        top = counts.orderBy(F.col("occurrences").desc(), F.col("track_uri").asc()).limit(k)
        return global_row_number(top, [("occurrences", False), ("track_uri", True)], "rank").select(
            "rank", "track_uri", "occurrences")
    if end != "tail":
        raise ValueError("end must be 'head' or 'tail'")
    total = counts.count()
    bottom = counts.orderBy(F.col("occurrences").asc(), F.col("track_uri").desc()).limit(k)
    back = global_row_number(bottom, [("occurrences", True), ("track_uri", False)], "_back")
    return back.select((F.lit(total) - F.col("_back") + 1).alias("rank"), "track_uri", "occurrences")


def track_ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """(pid, i, ngram) consecutive track n-grams of every corpus playlist."""
    return pop.track_ngrams(load_corpus(spark, data_dir), n)


def ngram_popularity(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """(ngram, occurrences) over the corpus."""
    return pop.ngram_popularity(load_corpus(spark, data_dir), n)


def ngram_vocabulary(spark: SparkSession, data_dir: str, n: int = 2, min_df: int = 2,
                     size: int = 262144) -> DataFrame:
    """(ngram, tid, tf, df): ranked n-grams seen in at least ``min_df`` playlists."""
    stats = pop.ngram_statistics(load_corpus(spark, data_dir), n).where(F.col("df") >= min_df)
    ranked = global_row_number(stats, [("tf", False), ("ngram", True)], "tid")
    return ranked.where(F.col("tid") <= size).select("ngram", F.col("tid").cast("int"), "tf", "df")
