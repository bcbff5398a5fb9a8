"""Exact global numbering: places counted range by range equal one ordered window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from segue.operators.ranking import global_row_number


def test_several_hundred_ranges_equal_one_window(spark):
    # Many ties in the first key (a third of the rows share one count) and unique terms.
    rows = [(i % 7 if i % 3 else 1, f"t{i:05d}") for i in range(9000)]
    df = spark.createDataFrame(rows, "tf long, term string")
    settings = {"spark.sql.shuffle.partitions": "400", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        ranged = global_row_number(df, [("tf", False), ("term", True)], "n")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(ranged.inputFiles()) > 300
    place = F.row_number().over(Window.orderBy(F.col("tf").desc(), "term"))
    joined = ranged.join(df.withColumn("w", place), ["tf", "term"])
    assert joined.count() == 9000
    assert joined.where(F.col("n") != F.col("w")).count() == 0


def test_no_rows(spark):
    df = spark.createDataFrame([], "tf long, term string")
    assert global_row_number(df, [("tf", False), ("term", True)], "n").collect() == []


def test_global_row_number_small_input(spark):
    df = spark.createDataFrame([(3, "b"), (3, "a"), (5, "z")], "tf long, term string")
    got = {r.term: r.n for r in global_row_number(df, [("tf", False), ("term", True)], "n").collect()}
    assert got == {"z": 1, "a": 2, "b": 3}
