"""Exact positions in a global order, found by all tasks together.

``global_row_number`` gives each row its 1-based place in a total order.  Spark sorts
the rows into ordered ranges, one for each task, and writes them with the place that
each row has in its range.  The numbers of rows in the ranges before, a table with one
row for each range, are then joined and added.  No task holds more than its own range,
the driver sees no rows, and the written ranges stay the same when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.session import scratch_path

#: ``monotonically_increasing_id`` has the task's number above these bits and the row's place below.
PLACE_BITS = 33


def _order_columns(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def global_row_number(df: DataFrame, order: list[tuple[str, bool]], name: str = "row_number") -> DataFrame:
    """Add ``name`` (bigint, 1-based) = position of the row in ``order``.

    ``order`` is a list of (column, ascending) pairs whose values are non-null and
    unique together, so the order is total and the numbering has no ties.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ranges")
    df.orderBy(*_order_columns(order)).withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    ranges = F.shiftright(name, PLACE_BITS).alias("_range")
    placed = spark.read.parquet(path).select("*", ranges)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col(name).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    # One row for each range: its size is bounded by the number of tasks.
    return placed.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + place).drop("_range", "_before")


def top_k(df: DataFrame, order: list[tuple[str, bool]], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (a top-k sort, not a full sort)."""
    return df.orderBy(*_order_columns(order)).limit(k)
