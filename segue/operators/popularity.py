"""Popularity and long-tail statistics of tracks, artists and track n-grams."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.lists import is_blank, ngrams
from segue.operators.ranking import global_row_number
from segue.operators.vocabulary import term_statistics

#: The most values that Spark's top-k sketch can track.
LARGEST_SKETCH = 1_000_000


def item_popularity(corpus: DataFrame, field: str = "track_uri", alias: str | None = None) -> DataFrame:
    """(item, occurrences, playlists): entries per item and corpus playlists holding it."""
    alias = alias or field
    counts = term_statistics(corpus, F.col("tracks")[field], alias)
    return counts.where(~is_blank(alias)).select(alias, F.col("tf").alias("occurrences"), F.col("df").alias("playlists"))


def artist_popularity(corpus: DataFrame) -> DataFrame:
    """(artist_uri, occurrences, playlists, tracks): also the artist's distinct tracks."""
    entries = (corpus.select("pid", F.explode("tracks").alias("t"))
               .select("pid", F.col("t.artist_uri").alias("artist_uri"), F.col("t.track_uri").alias("track_uri"))
               .where(~is_blank("artist_uri")))
    base = item_popularity(corpus, "artist_uri")
    tracks = (entries.where(~is_blank("track_uri")).select("artist_uri", "track_uri").distinct()
              .groupBy("artist_uri").agg(F.count(F.lit(1)).cast("long").alias("tracks")))
    return (base.join(tracks, "artist_uri", "left")
            .select("artist_uri", "occurrences", "playlists",
                    F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks")))


def _track_ngrams(n: int) -> Column:
    """All n-grams of a playlist: consecutive track URIs joined by spaces (null URI as '')."""
    return ngrams(F.transform(F.coalesce(F.col("tracks")["track_uri"], F.array()), lambda uri: F.coalesce(uri, F.lit(""))), n)


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """(value, rows, share): non-null values held by at least ``support`` of all rows, counted exactly.

    A sketch of bounded size finds the candidates in the pass that counts the rows.  Tracking
    10 / support values, it is off by less than half the support, so it names every value that
    reaches the support, among 2 / support values at most.  Only those are counted and shuffled.
    A support too small for the largest sketch asks for nearly every value: then all are counted.
    """
    values, tracked = df.select(column), math.ceil(10 / support) if support > 0 else math.inf
    if tracked > LARGEST_SKETCH:
        total = values.count()
    else:
        total, top = values.agg(F.count("*"), F.expr(f"approx_top_k(`{column}`, {math.ceil(2 / support)}, {tracked})")).first()
        names = df.sparkSession.createDataFrame([(x["item"],) for x in top or []], values.schema)
        values = values.join(F.broadcast(names), column, "left_semi")
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.lit(float(max(total, 1)))).where(F.col("share") >= support)


def track_ngrams(corpus: DataFrame, n: int = 2) -> DataFrame:
    """(pid, i, ngram): consecutive track URIs joined by spaces (null URI as '')."""
    return corpus.select("pid", F.posexplode(_track_ngrams(n)).alias("i", "ngram")).select(
        "pid", F.col("i").cast("int"), "ngram")


def ngram_statistics(corpus: DataFrame, n: int = 2) -> DataFrame:
    """(ngram, tf, df): occurrences and playlists per n-gram."""
    return term_statistics(corpus, _track_ngrams(n), "ngram")


def ngram_popularity(corpus: DataFrame, n: int = 2) -> DataFrame:
    return track_ngrams(corpus, n).groupBy("ngram").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))


def occurrence_counts(corpus: DataFrame, kind: str) -> DataFrame:
    """(item, occurrences) for kind 'track', 'album', 'artist' or 'bigram'."""
    if kind == "bigram":
        return ngram_popularity(corpus, 2).select(F.col("ngram").alias("item"), "occurrences")
    field = {"track": "track_uri", "album": "album_uri", "artist": "artist_uri"}[kind]
    return (corpus.select(F.explode(F.col("tracks")[field]).alias("item"))
            .where(~is_blank("item"))
            .groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("occurrences")))


def frequency_of_frequencies(counts: DataFrame) -> DataFrame:
    """(r, items): how many items occur exactly r times."""
    return (counts.groupBy(F.col("occurrences").alias("r"))
            .agg(F.count(F.lit(1)).cast("long").alias("items")))


def singleton_share(counts: DataFrame, below: int = 2) -> DataFrame:
    """(items, rare, rare_share, kept) for one count table."""
    agg = counts.agg(F.count(F.lit(1)).cast("long").alias("items"),
                     F.count_if(F.col("occurrences") < below).cast("long").alias("rare"))
    return agg.select("items", "rare",
                      F.try_divide(F.col("rare").cast("double"), F.col("items").cast("double")).alias("rare_share"),
                      (F.col("items") - F.col("rare")).alias("kept"))


def _counts_in_order(counts: DataFrame) -> DataFrame:
    """(r, items, _before): the count-of-counts table with the number of items that occur more than r times."""
    above = Window.orderBy(F.col("r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return frequency_of_frequencies(counts).withColumn("_before", F.coalesce(F.sum("items").over(above), F.lit(0)))


def head_mass(counts: DataFrame, k: int = 10000) -> DataFrame:
    """(n, head_sum, head_min, head_max, head_mean, head_share) of the k largest counts.

    The head is read from the count-of-counts table, which has one row per distinct
    count (at most about sqrt(2 * occurrences) rows), so items are never sorted.
    """
    taken = _counts_in_order(counts).withColumn("_take", F.greatest(F.lit(0), F.least(F.col("items"), F.lit(k) - F.col("_before"))))
    head = taken.agg(
        F.sum("_take").cast("long").alias("n"),
        F.sum(F.col("_take") * F.col("r")).cast("long").alias("head_sum"),
        F.min(F.when(F.col("_take") > 0, F.col("r"))).cast("long").alias("head_min"),
        F.max(F.when(F.col("_take") > 0, F.col("r"))).cast("long").alias("head_max"),
        F.sum(F.col("items") * F.col("r")).alias("_all"))
    return head.select(
        F.coalesce("n", F.lit(0)).alias("n"), "head_sum", "head_min", "head_max",
        F.try_divide(F.col("head_sum").cast("double"), F.col("n").cast("double")).alias("head_mean"),
        F.try_divide(F.col("head_sum").cast("double"), F.col("_all").cast("double")).alias("head_share"))


def rank_frequency(counts: DataFrame, item: str = "track_uri") -> DataFrame:
    """(rank, item, occurrences): 1-based rank by occurrences descending, ties by item."""
    return global_row_number(counts, [("occurrences", False), (item, True)], "rank").select(
        "rank", item, "occurrences")


#: Sums of logs are added up one by one for so many ranks; beyond them a formula is as exact.
SUMMED_RANKS = 100


def _log_sums(last: Column, power: int) -> Column:
    """The sum of ln(i) ** power over the ranks i = 1 .. ``last``, for power 1 or 2 (Euler-Maclaurin)."""
    def formula(x, ln):
        if power == 1:
            return x * ln - x + ln / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
        return x * ln * ln - 2 * x * ln + 2 * x + ln * ln / 2 + ln / (6 * x) - (2 * ln - 3) / (360 * x * x * x)

    sums = list(itertools.accumulate((math.log(i) ** power for i in range(1, SUMMED_RANKS + 1)), initial=0.0))
    rest = sums[-1] - formula(float(SUMMED_RANKS), math.log(SUMMED_RANKS))
    x = F.greatest(last, F.lit(SUMMED_RANKS)).cast("double")
    return F.when(last <= SUMMED_RANKS, F.get(F.lit(sums), last.cast("int"))).otherwise(formula(x, F.log(x)) + F.lit(rest))


def power_law(counts: DataFrame, tops: tuple[int, ...] = (100, 1000, 10000, 0)) -> DataFrame:
    """(top, items, slope, intercept, r_squared): how straight log10(occurrences) runs on log10(rank).

    One row for each of ``tops``: the line through that many of the most frequent items, 0 for
    all.  Items that occur equally often follow each other in rank, so the sums of the fit come
    from the count-of-counts table, and no item is sorted.  With fewer than two items there is no
    line; if all occur equally often it is level and explains nothing (``r_squared`` null).
    """
    end = F.col("_before") + F.col("items")
    used = (_counts_in_order(counts).withColumn("top", F.explode(F.array(*(F.lit(top) for top in tops))))
            .withColumn("_last", F.when(F.col("top") == 0, end).otherwise(F.least(end, F.col("top")))).where("_last > _before")
            .select("top", "r", (F.col("_last") - F.col("_before")).cast("double").alias("n"), F.log10(F.col("r").cast("double")).alias("y"),
                    *(((_log_sums(F.col("_last"), p) - _log_sums(F.col("_before"), p)) / math.log(10) ** p).alias("x" * p) for p in (1, 2))))
    sums = used.groupBy("top").agg(F.sum("n").alias("n"), F.sum("x").alias("x"), F.sum("xx").alias("xx"), F.expr("sum(n * y)").alias("y"),
                                   F.expr("sum(n * y * y)").alias("yy"), F.expr("sum(x * y)").alias("xy"), F.expr("min(r) = max(r)").alias("level"))
    sums = counts.sparkSession.createDataFrame([(top,) for top in tops], "top int").join(sums, "top", "left")
    spread_x, spread_y, both = (F.expr(e) for e in ("xx - x * x / n", "yy - y * y / n", "xy - x * y / n"))
    slope = F.when(F.col("n") < 2, None).when(F.col("level"), 0.0).otherwise(both / spread_x)
    lines = sums.select("*", slope.alias("slope"), F.when((F.col("n") >= 2) & ~F.col("level"), both * both / (spread_x * spread_y)).alias("r_squared"))
    return lines.select("top", F.coalesce("n", F.lit(0)).cast("long").alias("items"), "slope",
                        F.expr("(y - slope * x) / n").alias("intercept"), "r_squared")
