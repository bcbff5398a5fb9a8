"""File sources: playlist slice files, the challenge document, checksum manifests.

All readers declare their schemas.  File names are listed (a listing, bounded by the
number of files) and the contents are read by Spark in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segue.sources import schemas
from segue.sources.slices import classify_lines

CHALLENGE_DOCUMENT = T.StructType([T.StructField("playlists", T.ArrayType(schemas.CHALLENGE))])


def list_files(spark: SparkSession, folder: str, suffix: str = ".json") -> list[str]:
    """Full paths of the files in ``folder`` ending in ``suffix``, in name order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(path)
             if s.isFile() and s.getPath().getName().endswith(suffix)]
    return sorted(names, key=lambda p: p.rsplit("/", 1)[-1])


def read_playlist_slices(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Playlists of slice files (one JSON object per line), the first ``max_files`` in
    name order.  Adds ``slice``, the file name, as in the corpus table.
    Lines that are no valid playlist are left out."""
    files = list_files(spark, folder)
    if max_files is not None:
        files = files[:max_files]
    if not files:
        raise FileNotFoundError(f"no .json slice files in {folder}")
    lines = spark.read.text(files).select(F.col("value").alias("text"), F.col("_metadata.file_name").alias("slice"))
    valid = classify_lines(lines).where(F.col("reason").isNull())
    return valid.select(F.from_json("text", schemas.PLAYLIST_FIELDS).alias("p"), "slice").select("p.*", "slice")


def read_challenge_json(spark: SparkSession, path: str) -> DataFrame:
    """Query playlists from one multi-line JSON document ``{"playlists": [...]}``."""
    doc = spark.read.schema(CHALLENGE_DOCUMENT).option("multiLine", "true").json(path)
    return doc.select(F.inline("playlists"))


def parse_json_records(df: DataFrame, col: str, schema: T.DataType, explode: bool = False) -> DataFrame:
    """Parse a JSON text column with a declared schema; arrays may be exploded to rows."""
    parsed = df.withColumn(col, F.from_json(col, schema))
    return parsed.withColumn(col, F.explode(col)) if explode else parsed


def read_md5_manifest(spark: SparkSession, path: str) -> DataFrame:
    """(file, md5) from an ``md5sum`` listing: 32 hex digits, two spaces, a path."""
    lines = spark.read.text(path)
    m = F.regexp_extract("value", r"^([0-9a-fA-F]{32}) [ *](.+)$", 1)
    p = F.regexp_extract("value", r"^([0-9a-fA-F]{32}) [ *](.+)$", 2)
    return lines.select(F.element_at(F.split(p, "/"), -1).alias("file"), m.alias("md5")).where(F.col("md5") != "")


def verify_file_checksums(spark: SparkSession, folder: str, manifest: DataFrame, suffix: str = ".json") -> DataFrame:
    """(file, status, expected_md5, actual_md5) for slice files on disk against a manifest."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), F.md5("content").alias("actual_md5")))
    expected = manifest.select("file", F.col("md5").alias("expected_md5"))
    both = files.join(expected, "file", "full_outer")
    status = (F.when(F.col("actual_md5").isNull(), "missing")
              .when(F.col("expected_md5").isNull(), "unlisted")
              .when(F.lower("expected_md5") == F.col("actual_md5"), "ok").otherwise("mismatch"))
    return both.select("file", status.alias("status"), "expected_md5", "actual_md5")
