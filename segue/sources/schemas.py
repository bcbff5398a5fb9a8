"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql import types as T

TRACK = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_uri", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("album_uri", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

TRACKS = T.ArrayType(TRACK)

# Playlist fields as delivered in JSON files (the corpus table adds ``slice``).
PLAYLIST_FIELDS = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("collaborative", T.StringType()),
    T.StructField("modified_at", T.LongType()),
    T.StructField("num_tracks", T.LongType()),
    T.StructField("num_albums", T.LongType()),
    T.StructField("num_artists", T.LongType()),
    T.StructField("num_followers", T.LongType()),
    T.StructField("num_edits", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("tracks", TRACKS),
])

PLAYLIST = T.StructType(PLAYLIST_FIELDS.fields + [T.StructField("slice", T.StringType())])
PLAYLIST_COLUMNS = [f.name for f in PLAYLIST.fields]

CHALLENGE = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("num_holdouts", T.LongType()),
    T.StructField("num_samples", T.LongType()),
    T.StructField("num_tracks", T.LongType()),
    T.StructField("tracks", TRACKS),
])

SLICE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

SLICE_MANIFEST = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("md5", T.StringType()),
])

NEIGHBOR_TABLE = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("recpl", T.ArrayType(T.LongType())),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("tracks", T.ArrayType(T.StringType())),
])

INGESTED = T.StructType(PLAYLIST_FIELDS.fields + [
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

# Stored form of an ingested playlist: with a key of its content, by which repeats are found.
STORED = T.StructType(INGESTED.fields + [T.StructField("content_key", T.StringType())])

# Merged corpus rows with the columns that order snapshots of a playlist, and their bucket.
MERGED = T.StructType(PLAYLIST.fields + [
    T.StructField("_src", T.IntegerType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_line", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
])

# A merged row that came in later, with the track URIs of the row that it replaced.
CHANGES = T.StructType(MERGED.fields + [T.StructField("replaced", T.ArrayType(T.StringType()))])
