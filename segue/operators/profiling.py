"""Column profiles: summary statistics, equal-width histograms, null profiles, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import is_blank, list_length


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, count, mean, stddev, min, max) per column, nulls ignored; one pass.

    All statistics are computed in a single aggregate over the table and then
    unpivoted, so the table is read once whatever the number of columns.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").cast("long").alias("count"),
                     F.col(f"{c}__mean").alias("mean"),
                     F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stddev")).alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def histogram(df: DataFrame, column: str, buckets: int = 20) -> DataFrame:
    """(bucket, lower, upper, count): equal-width buckets between min and max.

    Nulls and NaN are skipped, the last bucket is closed, a constant column gives one
    bucket, empty buckets are kept, and no values give no rows.  The bounds are one
    aggregate row, read first; the bucket counts are a map-side combined aggregate.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).collect()[0]
    spark = df.sparkSession
    schema = "bucket int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    nb = 1 if lo == hi else buckets
    if lo == hi:
        idx = F.lit(0)
    else:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(nb) / F.lit(hi - lo)), F.lit(nb - 1)).cast("int")
    counts = dict(tuple(r) for r in vals.groupBy(idx.alias("b")).count().collect())
    rows = [(i, lo + i * (hi - lo) / nb, hi if i == nb - 1 else lo + (i + 1) * (hi - lo) / nb, int(counts.get(i, 0)))
            for i in range(nb)]
    return spark.createDataFrame(rows, schema)


def title_null_profile(df: DataFrame, source: str) -> DataFrame:
    """(source, rows, null_names, empty_names, blank_names, named)."""
    name = F.col("name")
    blank = name.rlike("^[ \\t\\n\\x0B\\f\\r]+$")
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(name.isNull()).cast("long").alias("null_names"),
        F.count_if(name == "").cast("long").alias("empty_names"),
        F.count_if(blank).cast("long").alias("blank_names"),
        F.count_if(name.isNotNull() & (name != "") & ~blank).cast("long").alias("named"),
    ).select(F.lit(source).alias("source"), "*")


def check_dataset(playlists: DataFrame) -> DataFrame:
    """(rule, violations) for six integrity rules of the raw corpus, in one aggregate.

    Entry-level rules are counted per row with array filters, so the lists are never
    exploded.
    """
    tracks = F.coalesce(F.col("tracks"), F.array())
    blank_uris = F.size(F.filter(tracks, lambda t: is_blank(t["track_uri"])))
    bad_pos = F.size(F.filter(tracks, lambda t, i: ~t["pos"].eqNullSafe(i.cast("long"))))
    agg = playlists.agg(
        F.count_if(F.col("pid").isNull()).cast("long").alias("null_pid"),
        (F.count(F.lit(1)) - F.count_distinct("pid")).cast("long").alias("duplicate_pid"),
        F.count_if(F.col("tracks").isNull()).cast("long").alias("null_tracks"),
        F.count_if(~F.col("num_tracks").eqNullSafe(list_length("tracks"))).cast("long").alias("num_tracks_mismatch"),
        F.sum(blank_uris).cast("long").alias("blank_track_uri"),
        F.sum(bad_pos).cast("long").alias("bad_pos"),
    )
    rules = ["null_pid", "duplicate_pid", "null_tracks", "num_tracks_mismatch", "blank_track_uri", "bad_pos"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
        for r in rules])).alias("x")).select("x.*")
