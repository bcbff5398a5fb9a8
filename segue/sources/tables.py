"""Readers for the table folder: one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segue.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corpus as stored: snapshots, repeats and all."""
    return spark.read.schema(schemas.PLAYLIST).parquet(table_path(data_dir, "playlists"))


def read_challenge_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query playlists (partial lists to be continued)."""
    return spark.read.schema(schemas.CHALLENGE).parquet(table_path(data_dir, "challenge_set"))


def read_challenge_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracks withheld from each query playlist."""
    schema = T.StructType([f for f in schemas.CHALLENGE.fields if f.name in ("pid", "tracks")])
    return spark.read.schema(schema).parquet(table_path(data_dir, "challenge_holdouts"))


def read_slice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of delivered playlist JSON files."""
    return spark.read.schema(schemas.SLICE_LINES).parquet(table_path(data_dir, "slice_lines"))


def read_slice_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected MD5 per delivered file."""
    return spark.read.schema(schemas.SLICE_MANIFEST).parquet(table_path(data_dir, "slice_manifest"))
