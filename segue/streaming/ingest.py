"""Streaming ingest of delivered playlist files.

Every micro-batch (one or more whole files) is validated like the batch ingest.  Valid playlists
and bad lines are written to two tables with a partition for each delivered file.  A file that is
read again, after a failure or by a new checkpoint, replaces its own partition, so nothing is lost or
doubled, and a batch costs as much as its own files.  The stream checkpoint records which files are
done, so a restart does not read them again.

A playlist can be repeated in several files.  Readers keep its first line (``read_ingested``), which
makes the result independent of the order in which the files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segue.sources import schemas, slices
from segue.streaming.delivery import join_path, read_delivery_stream, table_exists


def _write_files(df: DataFrame, path: str) -> None:
    (df.withColumn("delivery", F.col("file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path))


def ingest_batch(lines: DataFrame, out_dir: str) -> None:
    """Process one micro-batch: (file, line_no, text) rows of whole files."""
    classified = slices.classify_lines(lines).persist()
    _write_files(slices.first_copies(slices.decode_valid(classified)).select(*schemas.STORED.fieldNames()), join_path(out_dir, "playlists"))
    _write_files(slices.quarantine(classified), join_path(out_dir, "quarantine"))
    classified.unpersist()


def start_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when all files are done."""
    lines = read_delivery_stream(spark, landing_dir, files_per_batch)
    writer = (lines.writeStream.foreachBatch(lambda df, _: ingest_batch(df, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The playlist table: one row per distinct playlist, its first delivered line."""
    path = join_path(out_dir, "playlists")
    if not table_exists(spark, path):
        return spark.createDataFrame([], schemas.INGESTED)
    stored = spark.read.schema(schemas.STORED).parquet(path)
    return slices.first_copies(stored).select(*[f.name for f in schemas.INGESTED.fields])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    path = join_path(out_dir, "quarantine")
    schema = "file string, line_no int, reason string, text string"
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
