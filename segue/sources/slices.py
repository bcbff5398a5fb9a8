"""Delivered playlist JSON lines: validation, quarantine, de-duplication, checksums.

Each line must be exactly one JSON object whose fields have their declared types.
Each known field is read as a VARIANT, whose type (``schema_of_variant``) tells an
integer from a fraction, a quoted number or a too-large number, so validation needs
no Python.
Valid lines are then decoded with ``from_json`` and the declared schema.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.sources import schemas

INTEGER_FIELDS = ["modified_at", "num_tracks", "num_albums", "num_artists", "num_followers", "num_edits",
                  "duration_ms"]
STRING_FIELDS = ["name", "collaborative", "description"]
TRACK_INTEGER_FIELDS = ["pos", "duration_ms"]
TRACK_STRING_FIELDS = ["track_uri", "track_name", "artist_uri", "artist_name", "album_uri", "album_name"]
CONTENT_FIELDS = [f.name for f in schemas.PLAYLIST_FIELDS.fields]


#: Text must be plain JSON, without the liberties that Spark's parser takes by default.
PLAIN_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}


def _variants(names: list[str]) -> str:
    return ", ".join(f"{name}: variant" for name in names)


#: The known fields with whatever they hold.  Unknown ones are only passed over.
LINE = (f"v struct<{_variants(['pid', *INTEGER_FIELDS, *STRING_FIELDS])}, "
        f"tracks: array<struct<{_variants(TRACK_INTEGER_FIELDS + TRACK_STRING_FIELDS)}>>>, _bad string")


def _fields_ok(v: Column, integer_fields: list[str], string_fields: list[str]) -> Column:
    """Whether each field is absent, null or of its type."""
    out = F.lit(True)
    for names, kind in ((integer_fields, "BIGINT"), (string_fields, "STRING")):
        for name in names:
            out = out & F.coalesce(F.schema_of_variant(v[name]), F.lit("VOID")).isin("VOID", kind)
    return out


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid line, else 'not_json', 'missing_pid' or 'bad_type'.

    Keys may repeat, in known and unknown fields; the last value counts.
    """
    # Each parse ends with its value.  Text that goes on behind an object breaks the list or the object around it.
    fields = F.from_json(F.concat(F.lit('{"v":'), "text", F.lit("}")), LINE, PLAIN_JSON)
    alone = F.from_json(F.concat(F.lit("["), "text", F.lit("]")), "array<string>", PLAIN_JSON)
    v = F.col("_line.v")
    pid = F.schema_of_variant(v["pid"])
    no_pid = F.when(pid.isNull(), F.get_json_object("text", "$.pid").isNull()).otherwise(pid == "VOID")
    # A list of tracks with anything but objects in it leaves a mark in _bad.
    tracks_ok = F.col("_line._bad").isNull() & F.forall(F.coalesce(v["tracks"], F.array()), lambda t: t.isNotNull() & _fields_ok(
        t, TRACK_INTEGER_FIELDS, TRACK_STRING_FIELDS))
    reason = (F.when(v.isNull() | ~F.coalesce(F.col("_values") == 1, F.lit(False)), "not_json")
              .when(no_pid, "missing_pid")
              .when(pid.isNull() | (pid != "BIGINT") | ~_fields_ok(v, INTEGER_FIELDS, STRING_FIELDS) | ~tracks_ok, "bad_type"))
    return (lines.withColumn("_line", fields).withColumn("_values", F.size(alone)).withColumn("reason", reason)
            .drop("_line", "_values"))


def quarantine(classified: DataFrame) -> DataFrame:
    """(file, line_no, reason, text) of every invalid line, repeats included."""
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "text")


def decode_valid(classified: DataFrame) -> DataFrame:
    """Typed playlist columns plus file, line_no and a content key of the decoded values."""
    parsed = (classified.where(F.col("reason").isNull())
              .select("file", "line_no", F.from_json("text", schemas.PLAYLIST_FIELDS).alias("p")))
    return parsed.select("p.*", "file", "line_no", F.sha2(F.to_json("p"), 256).alias("content_key"))


def first_copies(decoded: DataFrame) -> DataFrame:
    """One row per distinct decoded playlist: its first line by (file, line_no).

    ``row_number() = 1`` lets Spark cut each map task's copies of a line to one before
    the shuffle, so a line repeated very often does not pile up in one task.
    """
    w = Window.partitionBy("content_key").orderBy("file", "line_no")
    return decoded.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(playlists, quarantine, classified) for a batch of delivered lines."""
    # Playlists, quarantine and counts all read the classification; parse once.
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    playlists = first_copies(decode_valid(classified)).select(*[f.name for f in schemas.INGESTED.fields])
    return playlists, quarantine(classified), classified


def ingest_counts(classified: DataFrame) -> DataFrame:
    """(read, valid, repeated, quarantined): one row of line counts, one aggregate.

    read = valid + repeated + quarantined, where valid counts distinct playlists.
    """
    content = F.from_json("text", schemas.PLAYLIST_FIELDS)
    key = F.when(F.col("reason").isNull(), F.sha2(F.to_json(content), 256))
    agg = classified.select("reason", key.alias("_k")).agg(
        F.count(F.lit(1)).alias("read"), F.count("_k").alias("valid_lines"),
        F.count_distinct("_k").alias("valid"), F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    return agg.select(F.col("read").cast("long"), F.col("valid").cast("long"),
                      (F.col("valid_lines") - F.col("valid")).cast("long").alias("repeated"),
                      F.col("quarantined").cast("long"))


def file_checksums(lines: DataFrame) -> DataFrame:
    """(file, actual_md5): MD5 of each file's bytes, i.e. its lines in line_no order
    each followed by a newline.  A file is one unit of work, like reading it."""
    per_file = lines.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_l"))
    body = F.concat(F.array_join(F.transform("_l", lambda x: x["text"]), "\n"), F.lit("\n"))
    return per_file.select("file", F.md5(F.encode(body, "UTF-8")).alias("actual_md5"))


def verify_checksums(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file, status, expected_md5, actual_md5) for every file in either table."""
    actual = file_checksums(lines)
    expected = manifest.select("file", F.col("md5").alias("expected_md5"))
    both = actual.join(expected, "file", "full_outer")
    status = (F.when(F.col("actual_md5").isNull(), "missing")
              .when(F.col("expected_md5").isNull(), "unlisted")
              .when(F.lower("expected_md5") == F.col("actual_md5"), "ok").otherwise("mismatch"))
    return both.select("file", status.alias("status"), "expected_md5", "actual_md5")


def checksum_verdict(report: DataFrame) -> str:
    """'OK' when every file is ok, else 'FAILED'."""
    return "OK" if report.where(F.col("status") != "ok").limit(1).count() == 0 else "FAILED"
