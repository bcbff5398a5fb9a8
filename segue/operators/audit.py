"""Audits of final recommendation lists and of the stages that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import is_blank


def validate_lists(lists: DataFrame, queries: DataFrame, seeds: DataFrame, known: DataFrame,
                   n: int = 500) -> DataFrame:
    """(pid, n_tracks, n_distinct, n_blank, n_unknown, n_seed_leaks, ok) per query.

    ``known`` holds every track_uri seen in the corpus; ``seeds`` the (pid, track_uri)
    seeds.  Queries without a list count as empty lists.
    """
    entries = lists.select("pid", F.explode("tracks").alias("track_uri"))
    marked = (entries.join(known.select("track_uri", F.lit(True).alias("_known")).distinct(), "track_uri", "left")
              .join(seeds.select("pid", "track_uri", F.lit(True).alias("_seed")), ["pid", "track_uri"], "left"))
    per = marked.groupBy("pid").agg(
        F.count(F.lit(1)).cast("int").alias("n_tracks"),
        F.count_distinct("track_uri").cast("int").alias("n_distinct"),
        F.count_if(is_blank("track_uri")).cast("int").alias("n_blank"),
        F.count_if(F.col("_known").isNull()).cast("int").alias("n_unknown"),
        F.count_distinct(F.when(F.col("_seed"), F.col("track_uri"))).cast("int").alias("n_seed_leaks"))
    full = queries.select("pid").join(per, "pid", "left")
    cols = ["n_tracks", "n_distinct", "n_blank", "n_unknown", "n_seed_leaks"]
    full = full.select("pid", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in cols])
    ok = ((F.col("n_tracks") == n) & (F.col("n_distinct") == n) & (F.col("n_blank") == 0)
          & (F.col("n_unknown") == 0) & (F.col("n_seed_leaks") == 0))
    return full.withColumn("ok", ok)


def verdict(validation: DataFrame) -> bool:
    """True when every query's list passed validation."""
    return validation.where(~F.col("ok")).limit(1).count() == 0


def seed_hits(ranked: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pid, track_uri, rank) of seeds present in a ranking (empty for a correct list)."""
    return ranked.join(seeds.select("pid", "track_uri"), ["pid", "track_uri"]).select("pid", "track_uri", "rank")


def short_lists(lists: DataFrame, queries: DataFrame, n: int = 500) -> DataFrame:
    """(pid, length) of queries whose list is shorter than n (missing lists count 0)."""
    lengths = queries.select("pid").join(lists.select("pid", F.size("tracks").alias("_l")), "pid", "left")
    return (lengths.select("pid", F.coalesce("_l", F.lit(0)).cast("int").alias("length"))
            .where(F.col("length") < n))


def stage_coverage(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """(stage, queries): distinct pids surviving each named stage."""
    out = None
    for name, df in stages:
        row = df.agg(F.count_distinct("pid").cast("long").alias("queries")).select(
            F.lit(name).alias("stage"), "queries")
        out = row if out is None else out.unionByName(row)
    return out
