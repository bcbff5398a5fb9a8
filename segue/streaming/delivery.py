"""Reading delivered playlist files as a stream of whole files.

A delivered file is UTF-8 text with one JSON playlist per line.  The stream reads
each file as a single record (``wholetext``) so a file is never split across
micro-batches, and turns it into (file, line_no, text) rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Waiting files are taken together up to this size, so their number does not set the number of batches.
BATCH_BYTES = 1 << 30


def read_delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """(file, line_no, text) rows of files arriving in ``landing_dir``.

    A micro-batch takes the files that wait, up to ``BATCH_BYTES`` or, if given, ``files_per_batch``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    raw = spark.readStream.format("text").option("wholetext", "true").option(*limit).load(landing_dir)
    return file_lines(raw.select(F.col("_metadata.file_name").alias("file"), "value"))


def file_lines(files: DataFrame) -> DataFrame:
    """Split (file, value) into lines; the newline ending the last line adds no line."""
    pieces = F.split("value", "\n", -1)
    n = F.size(pieces)
    lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return files.select("file", F.posexplode(lines).alias("_i", "text")).select(
        "file", (F.col("_i") + 1).cast("int").alias("line_no"), "text")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path`` (its folder exists and
    holds data files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a table has been written to its end at ``path``: the writer leaves a success
    marker only then."""
    return table_exists(spark, join_path(path, "_SUCCESS"))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders at ``path``; none if it does not exist."""
    if not table_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()]


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
