"""Items that keep company: for each item, those that most often share its lists.

The similarity of two items is the Jaccard similarity of the sets of lists that hold them.
It is never above the quotient of their frequencies, the rarer one's by the commoner one's,
so most pairs of a rare item and a common one can be told apart from the nearest by frequency
alone.  Pairs of about equal frequency are counted first; another pair is counted only if its
quotient reaches the k-th similarity that one of its items has found by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.lists import is_blank
from segue.operators.ranking import global_row_number
from segue.operators.vocabulary import term_statistics
from segue.session import scratch_path

#: Frequencies of a first pair differ by this factor at most.
NEAR = 4


def _shared(members: DataFrame, wanted: Column) -> DataFrame:
    """(a, b, df_a, df_b, shared) of the ``wanted`` pairs of items in one list, a the rarer one, each pair once.

    A list is compared with itself inside the join; only wanted pairs leave it and are shuffled.
    """
    a, b = (members.select("pid", *(F.col(c).alias(f"{c}_{side}") for c in members.columns if c != "pid")) for side in "ab")
    pairs = a.join(b, "pid").where((F.struct("df_a", "id_a") < F.struct("df_b", "id_b")) & wanted)
    return pairs.groupBy("id_a", "id_b", "df_a", "df_b").agg(F.count("*").alias("shared"))


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """(id, rank, other, shared, distance): the k nearest of each item, from pairs taken both ways."""
    both = F.array(F.struct(F.col("id_a").alias("id"), F.col("id_b").alias("other")),
                   F.struct(F.col("id_b").alias("id"), F.col("id_a").alias("other")))
    similarity = F.col("shared") / (F.col("df_a") + F.col("df_b") - F.col("shared"))
    rows = pairs.select(F.explode(both).alias("p"), "shared", (F.lit(1.0) - similarity).alias("distance"))
    order = Window.partitionBy("id").orderBy("distance", "other")
    return rows.select("p.*", "shared", "distance").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_items(lists: DataFrame, items: str = "items", k: int = 10, min_df: int = 2) -> DataFrame:
    """(item, rank, similar, shared, distance): up to k nearest other items of each item.

    ``lists`` has one row for each list, with its ``pid`` and an array of strings.  Order and
    repeats in a list do not matter; blank items and those in fewer than ``min_df`` lists take no
    part.  Ties go to the smaller item.  An item that shares no list with another has no row.
    """
    spark = lists.sparkSession
    known = term_statistics(lists, items, "item").where((F.col("df") >= min_df) & ~is_blank("item")).select("item", "df")
    # Numbers in the order of the items: they break ties as the items would, and are shorter.
    names = global_row_number(known, [("item", True)], "id")
    path = scratch_path(spark, "members")
    (lists.select("pid", F.explode(F.array_distinct(items)).alias("item")).join(names, "item")
     .select("pid", "id", "df").write.parquet(path))
    members = spark.read.parquet(path)

    near = scratch_path(spark, "near-pairs")
    _shared(members, F.col("df_b") <= NEAR * F.col("df_a")).write.parquet(near)
    first = spark.read.parquet(near)
    reached = _nearest(first, k).where(F.col("rank") == k).select("id", (F.lit(1.0) - F.col("distance")).alias("reached"))
    # The margin covers the rounding of distances.
    bounded = members.join(reached, "id", "left").withColumn("reached", F.coalesce("reached", F.lit(0.0)) - 1e-12)
    far = _shared(bounded, (F.col("df_b") > NEAR * F.col("df_a"))
                  & (F.col("df_a") / F.col("df_b") >= F.least("reached_a", "reached_b")))

    found = _nearest(first.unionByName(far), k)
    return (found.join(names.select("id", "item"), "id")
            .join(names.select(F.col("id").alias("other"), F.col("item").alias("similar")), "other")
            .select("item", "rank", "similar", "shared", "distance"))
