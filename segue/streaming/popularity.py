"""Track popularity kept current while delivered files stream in.

The state folder holds one or more generations.  A generation starts with two tables:

* ``merged``  the merged corpus, one row per pid with the upsert order columns, in buckets of pids;
* ``counts``  (track_uri, occurrences, playlists) over that corpus.

After that it only grows, by the table ``changes``: the delivered rows that replaced an older
snapshot or were new, each with the track URIs of the row that it replaced.  So a micro-batch writes
its own playlists and reads the buckets that they fall in, however large the corpus is.  Popularity
is ``counts`` plus the tracks of the changes less the tracks that they replaced.

Each change is complete in itself, and a delivered row becomes one only if it beats the row in place.
A batch that is repeated, after a failure or by a new checkpoint, therefore adds what is missing and
nothing else.  ``compact`` starts the next generation from the merged rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segue.functions.lists import is_blank
from segue.operators.popularity import item_popularity
from segue.operators.snapshots import _ranked_sources, precedence, upsert_rows
from segue.sources import schemas, slices
from segue.streaming.delivery import folder_names, join_path, read_delivery_stream, table_complete

#: Rows of the corpus in a bucket, on average.
BUCKET_ROWS = 100_000


def _in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod("pid", F.lit(buckets)).cast("int"))


def _generation(spark: SparkSession, state_dir: str) -> tuple[int, int, str] | None:
    """(number, buckets, path) of the newest complete generation; the counts are written last."""
    names = [tuple(map(int, name.split("-"))) for name in folder_names(spark, state_dir) if re.fullmatch(r"\d+-\d+", name)]
    for number, buckets in sorted(names, reverse=True):
        path = join_path(state_dir, f"{number}-{buckets}")
        if table_complete(spark, join_path(path, "counts")):
            return number, buckets, path
    return None


def _rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a generation, also those that a change replaced."""
    merged = spark.read.schema(schemas.MERGED).parquet(join_path(path, "merged"))
    return merged.unionByName(spark.read.schema(schemas.CHANGES).parquet(join_path(path, "changes")).drop("replaced"))


def _start(rows: DataFrame, counts: DataFrame | None, state_dir: str, number: int) -> str:
    """Write a generation from rows with the order columns, one for each pid."""
    spark = rows.sparkSession
    buckets = rows.count() // BUCKET_ROWS + 1
    path = join_path(state_dir, f"{number}-{buckets}")
    merged = _in_buckets(rows, buckets).select(*schemas.MERGED.fieldNames()).repartition("bucket")
    merged.write.mode("overwrite").partitionBy("bucket").parquet(join_path(path, "merged"))
    spark.createDataFrame([], schemas.CHANGES).write.mode("overwrite").parquet(join_path(path, "changes"))
    if counts is None:
        counts = item_popularity(spark.read.schema(schemas.MERGED).parquet(join_path(path, "merged")))
    counts.write.mode("overwrite").parquet(join_path(path, "counts"))
    return path


def initialise(spark: SparkSession, corpus_rows: DataFrame, state_dir: str) -> None:
    """Write the first generation from the stored corpus unless there is one."""
    if _generation(spark, state_dir) is None:
        _start(upsert_rows(_ranked_sources(corpus_rows, spark.createDataFrame([], schemas.INGESTED))), None, state_dir, 0)


def merge_batch(spark: SparkSession, lines: DataFrame, state_dir: str) -> None:
    """Add the delivered lines that change the merged corpus to the changes."""
    _, buckets, path = _generation(spark, state_dir)
    delivered, _, classified = slices.ingest_lines(lines)
    nothing = spark.createDataFrame([], schemas.PLAYLIST)
    new = _in_buckets(upsert_rows(_ranked_sources(nothing, delivered)), buckets).persist()
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    held = _rows(spark, path).where(F.col("bucket").isin(touched)).join(new.select("pid"), "pid", "left_semi")
    uris = F.coalesce(F.col("tracks")["track_uri"], F.array())
    old = held.groupBy("pid").agg(F.min(precedence()).alias("_place"), F.min_by(uris, precedence()).alias("replaced"))
    changes = new.join(old, "pid", "left").where(F.col("_place").isNull() | (precedence() < F.col("_place")))
    changes.select(*schemas.CHANGES.fieldNames()).write.mode("append").partitionBy("bucket").parquet(join_path(path, "changes"))
    new.unpersist()
    classified.unpersist()


def compact(spark: SparkSession, state_dir: str) -> str:
    """Start a new generation without changes; returns the folder of the old one.

    Worth its cost once the changes are a fair share of the corpus.  No stream may write to the state
    meanwhile.  The old generation is no longer read by new queries and can be removed when the
    running ones have ended.
    """
    number, _, path = _generation(spark, state_dir)
    _start(upsert_rows(_rows(spark, path)), read_popularity(spark, state_dir), state_dir, number + 1)
    return path


def start_popularity_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops when all files are done."""
    lines = read_delivery_stream(spark, landing_dir)
    writer = (lines.writeStream.foreachBatch(lambda df, _: merge_batch(df.sparkSession, df, state_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_popularity(spark: SparkSession, state_dir: str) -> DataFrame:
    """(track_uri, occurrences, playlists) of the merged corpus, changes included."""
    _, _, path = _generation(spark, state_dir)
    changes = spark.read.schema(schemas.CHANGES).parquet(join_path(path, "changes"))
    sides = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("tracks")["track_uri"].alias("uris")),
                              F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("uris")))).alias("s")
    entries = (changes.select("pid", "_file", "_line", sides)
               .select("pid", "_file", "_line", "s.sign", F.explode("s.uris").alias("track_uri")).where(~is_blank("track_uri")))
    each = entries.groupBy("pid", "_file", "_line", "sign", "track_uri").agg(F.count("*").alias("n"))
    signed = each.select("track_uri", (F.col("sign") * F.col("n")).alias("occurrences"), F.col("sign").cast("long").alias("playlists"))
    counts = spark.read.parquet(join_path(path, "counts")).unionByName(signed)
    return counts.groupBy("track_uri").agg(*(F.sum(c).cast("long").alias(c) for c in ("occurrences", "playlists"))).where("playlists > 0")


def read_merged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged corpus in the playlists schema."""
    return upsert_rows(_rows(spark, _generation(spark, state_dir)[2])).select(*schemas.PLAYLIST_COLUMNS)
