"""Corpus snapshots: one row per playlist, the newest version wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshots(playlists: DataFrame) -> DataFrame:
    """One row per pid: the row with the greatest ``modified_at``.

    Rows equal in (pid, modified_at) are full copies, so no further tie-break is
    needed.  ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a pid repeated many times ships at most one row per map task.
    """
    w = Window.partitionBy("pid").orderBy(F.col("modified_at").desc())
    return (playlists.withColumn("_snapshot", F.row_number().over(w))
            .where(F.col("_snapshot") == 1).drop("_snapshot"))


def _ranked_sources(corpus_rows: DataFrame, delivered: DataFrame) -> DataFrame:
    """Corpus rows (_src 0) and delivered rows (_src 1, slice = delivery file) together."""
    from segue.sources.schemas import PLAYLIST_FIELDS
    fields = [f.name for f in PLAYLIST_FIELDS.fields]
    base = corpus_rows.select(*fields, "slice", F.lit(0).alias("_src"),
                              F.lit(None).cast("string").alias("_file"), F.lit(None).cast("int").alias("_line"))
    new = delivered.select(*fields, F.col("file").alias("slice"), F.lit(1).alias("_src"),
                           F.col("file").alias("_file"), F.col("line_no").alias("_line"))
    return base.unionByName(new)


def newest_first() -> list:
    """Winner order of an upsert: newest snapshot, then corpus before delivery, then
    the first delivered line by file and line number."""
    return [F.col("modified_at").desc(), F.col("_src").asc(), F.col("_file").asc_nulls_first(),
            F.col("_line").asc_nulls_first()]


def precedence() -> Column:
    """The order of ``newest_first`` as one value: of two rows, the winner has the smaller one."""
    return F.struct(F.col("modified_at").isNull().alias("none"), F.bitwise_not("modified_at").alias("age"), F.col("_src").alias("src"),
                    F.col("_file").isNotNull().alias("sent"), F.col("_file").alias("file"), F.col("_line").alias("line"))


def upsert_rows(rows: DataFrame) -> DataFrame:
    """One row per pid of ``rows`` (with _src/_file/_line), the winner of ``newest_first``."""
    w = Window.partitionBy("pid").orderBy(*newest_first())
    return rows.withColumn("_win", F.row_number().over(w)).where(F.col("_win") == 1).drop("_win")


def upsert_snapshots(corpus_rows: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered snapshots into the corpus: each pid keeps its newest snapshot.

    Stale deliveries change nothing, and applying the same delivery again gives the
    same table, because the winner is a pure function of the candidate rows.
    """
    from segue.sources.schemas import PLAYLIST_COLUMNS
    return upsert_rows(_ranked_sources(corpus_rows, delivered)).select(*PLAYLIST_COLUMNS)


def upsert_counts(corpus_rows: DataFrame, delivered: DataFrame) -> DataFrame:
    """(inserted, updated, stale): new pids, pids whose corpus row was replaced, and
    delivered rows of corpus pids that are not in the result, as another row beat them."""
    rows = _ranked_sources(corpus_rows, delivered)
    w = Window.partitionBy("pid").orderBy(*newest_first())
    flagged = rows.withColumn("_win", F.row_number().over(w) == 1)
    per_pid = flagged.groupBy("pid").agg(
        F.max(F.col("_src") == 0).alias("_has_corpus"),
        F.max(F.col("_win") & (F.col("_src") == 1)).alias("_delivered_won"),
        F.count_if((F.col("_src") == 1) & ~F.col("_win")).alias("_lost"))
    return per_pid.agg(
        F.count_if(~F.col("_has_corpus")).cast("long").alias("inserted"),
        F.count_if(F.col("_has_corpus") & F.col("_delivered_won")).cast("long").alias("updated"),
        F.sum(F.when(F.col("_has_corpus"), F.col("_lost")).otherwise(0)).cast("long").alias("stale"))
