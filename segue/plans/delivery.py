"""Batch jobs over delivered playlist files: checksums, ingest, quarantine, upsert."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.snapshots import upsert_counts, upsert_snapshots
from segue.session import scratch_path
from segue.sources import schemas, slices, tables


def verify_slice_checksums(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file checksum status against the manifest, written to ``out_dir`` with the overall
    verdict (OK or FAILED) and read back."""
    out_dir = out_dir or scratch_path(spark, "checksums")
    slices.verify_checksums(tables.read_slice_lines(spark, data_dir), tables.read_slice_manifest(spark, data_dir)) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    report = spark.read.parquet(os.path.join(out_dir, "report"))
    verdict = slices.checksum_verdict(report)
    spark.range(1).select(F.lit(verdict).alias("verdict")).write.mode("overwrite").parquet(os.path.join(out_dir, "verdict"))
    return report


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line_no, reason, text) of delivered lines that are not valid playlists."""
    return slices.quarantine(slices.classify_lines(tables.read_slice_lines(spark, data_dir)))


def ingest_playlist_slices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered lines, write distinct valid playlists, the quarantine and the line
    counts to ``out_dir``, and return the playlist table read back."""
    out_dir = out_dir or scratch_path(spark, "ingest")
    playlists, bad, classified = slices.ingest_lines(tables.read_slice_lines(spark, data_dir))
    playlists.write.mode("overwrite").parquet(os.path.join(out_dir, "playlists"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    slices.ingest_counts(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "counts"))
    return spark.read.schema(schemas.INGESTED).parquet(os.path.join(out_dir, "playlists"))


def upsert_playlist_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge delivered snapshots into the corpus; writes the merged table, the
    quarantine and the (inserted, updated, stale) counts, returns the merged table."""
    out_dir = out_dir or scratch_path(spark, "upsert")
    corpus_rows = tables.read_playlists(spark, data_dir)
    delivered, bad, _ = slices.ingest_lines(tables.read_slice_lines(spark, data_dir))
    delivered = delivered.persist()
    upsert_snapshots(corpus_rows, delivered).write.mode("overwrite").parquet(os.path.join(out_dir, "playlists"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    upsert_counts(corpus_rows, delivered).write.mode("overwrite").parquet(os.path.join(out_dir, "counts"))
    return spark.read.schema(schemas.PLAYLIST).parquet(os.path.join(out_dir, "playlists"))
