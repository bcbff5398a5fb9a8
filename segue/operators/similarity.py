"""Set similarity search: min-hash candidates, exact Jaccard distances, k-NN, joins.

A playlist is the set of distinct indices of its vector.  Jaccard distance is
``1 - |A and B| / |A or B|``.

* ``batch_neighbors`` and ``exact_neighbors`` answer every query in one job.  Queries meet
  blocks of the corpus, whose inverted index (index -> playlists) counts the shared indices;
  the first also asks for a common min-hash value.
* ``similarity_join`` uses prefix filtering (rare indices first): two sets with
  similarity of at least s must share an index among the first
  ``|A| - ceil(s |A|) + 1`` of each, so pairs that only share popular indices are
  never formed, and every pair under the threshold is still found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.minhash import DEFAULT_TABLES, hash_parameters, signature
from segue.operators.set_blocks import nearest_sets

DEFAULT_K = 100
DEFAULT_MIN_TERMS = 2


def item_sets(vectors: DataFrame, min_terms: int = DEFAULT_MIN_TERMS) -> DataFrame:
    """(pid, items, n_items) for vectors with at least ``min_terms`` distinct indices."""
    return (vectors.select("pid", F.col("indices").alias("items"))
            .withColumn("n_items", F.size("items"))
            .where(F.col("n_items") >= min_terms))


def with_signatures(sets: DataFrame, params: list[tuple[int, int]] | None = None) -> DataFrame:
    """Add ``signature``: one min-hash per table."""
    params = params or hash_parameters(DEFAULT_TABLES)
    return sets.withColumn("signature", signature("items", params))


def jaccard_distance(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return F.lit(1.0) - shared.cast("double") / (size_a + size_b - shared).cast("double")


def batch_neighbors(query_sets: DataFrame, corpus_sets: DataFrame, k: int = DEFAULT_K,
                    params: list[tuple[int, int]] | None = None, exclude_self: bool = False) -> DataFrame:
    """Up to k nearest corpus playlists per query among its min-hash candidates.

    Candidates are corpus playlists that share a value with the query in one hash table.
    """
    params = params or hash_parameters(DEFAULT_TABLES)
    cs = corpus_sets if "signature" in corpus_sets.columns else with_signatures(corpus_sets, params)
    return nearest_sets(with_signatures(query_sets, params), cs, k, exclude_self)


def exact_neighbors(query_sets: DataFrame, corpus_sets: DataFrame, k: int = DEFAULT_K,
                    exclude_self: bool = False) -> DataFrame:
    """The k corpus playlists with the smallest exact distance (< 1) per query."""
    return nearest_sets(query_sets.select("pid", "items"), corpus_sets.select("pid", "items"), k, exclude_self)


def neighbor_lists(neighbors: DataFrame, queries: DataFrame) -> DataFrame:
    """(pid, recpl) for every query pid; recpl in rank order, empty when none."""
    lists = (neighbors.groupBy("pid")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "recpid"))).alias("_l")))
    return (queries.select("pid").join(lists, "pid", "left")
            .select("pid", F.coalesce(F.col("_l.recpid"), F.array().cast("array<bigint>")).alias("recpl")))


def _prefix_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Candidate pairs (idA, idB) of different playlists, each pair once, A the smaller set.

    Indices are ordered from rare to common.  Sets with the wanted similarity share at least
    ``need`` indices, so the first one they share is near the beginning of both, and enough
    indices follow it in both; for the smaller set the beginning is shorter.
    """
    exploded = sets.select("pid", "n_items", F.explode("items").alias("item"))
    freq = exploded.groupBy("item").agg(F.count(F.lit(1)).alias("_df"))
    at = F.row_number().over(Window.partitionBy("pid").orderBy("_df", "item"))
    ordered = exploded.join(freq, "item").withColumn("_at", at)

    def beginning(share: float, suffix: str) -> DataFrame:
        last = F.col("n_items") - F.ceil(F.col("n_items") * F.lit(share) - F.lit(1e-9)) + 1
        return ordered.where(F.col("_at") <= last).select(
            F.col("pid").alias("id" + suffix), F.col("n_items").alias("_n" + suffix), F.col("_at").alias("_at" + suffix), "item")

    need = F.greatest(F.lit(1), F.ceil((F.col("_nA") + F.col("_nB")) * F.lit(similarity / (1 + similarity)) - F.lit(1e-9)))
    follow = F.least(F.col("_nA") - F.col("_atA"), F.col("_nB") - F.col("_atB"))
    joined = beginning(2 * similarity / (1 + similarity), "A").join(beginning(similarity, "B"), "item").where(
        (F.struct("_nA", "idA") < F.struct("_nB", "idB"))
        & (F.col("_nA") >= F.col("_nB") * F.lit(similarity) - F.lit(1e-9)) & (follow + 1 >= need))
    return joined.select("idA", "idB").distinct()


def similarity_join(sets: DataFrame, threshold: float = 0.6, drop_identical: bool = False,
                    params: list[tuple[int, int]] | None = None) -> DataFrame:
    """(idA, idB, distance) for ordered pairs with distance < threshold (self-pairs too).

    Each pair of different playlists is compared once and returned both ways.  With
    ``params`` only pairs that also share a min-hash value are returned; the candidates are
    the same, as a bucket of a common index would pair all playlists that hold it.
    """
    if threshold > 1:
        raise ValueError("threshold above 1 would pair every playlist with every other")
    pairs = _prefix_pairs(sets, 1.0 - threshold)
    cols = ["pid", "items", "n_items"]
    if params is not None:
        cols.append("signature")
    signed = sets if params is None else with_signatures(sets, params)
    left = signed.select(*[F.col(c).alias(c + "_a") for c in cols])
    right = signed.select(*[F.col(c).alias(c + "_b") for c in cols])
    scored = (pairs.join(left, pairs.idA == F.col("pid_a")).join(right, pairs.idB == F.col("pid_b"))
              .withColumn("distance", jaccard_distance(F.col("items_a"), F.col("items_b"),
                                                       F.col("n_items_a"), F.col("n_items_b"))))
    keep = F.col("distance") < threshold
    if drop_identical:
        keep = keep & (F.col("distance") > 0)
    if params is not None:
        keep = keep & F.exists(F.arrays_zip("signature_a", "signature_b"),
                               lambda z: z["signature_a"] == z["signature_b"])
    both = F.array(F.struct("idA", "idB"), F.struct(F.col("idB").alias("idA"), F.col("idA").alias("idB")))
    found = scored.where(keep).select(F.explode(both).alias("p"), "distance").select("p.*", "distance")
    if drop_identical or threshold <= 0:
        return found
    return found.unionByName(sets.select(F.col("pid").alias("idA"), F.col("pid").alias("idB"), F.lit(0.0).alias("distance")))


def nearest_neighbors(key: int, sets: DataFrame, corpus_sets: DataFrame, k: int = DEFAULT_K,
                      params: list[tuple[int, int]] | None = None) -> DataFrame:
    """(rank, recpid, distance): up to k candidates closest to one playlist ``key``.

    ``sets`` holds the searchable playlists (corpus and queries); the key is looked
    up there and excluded from its own result.
    """
    one = sets.where(F.col("pid") == F.lit(key))
    found = batch_neighbors(one, corpus_sets.where(F.col("pid") != F.lit(key)), k, params)
    return found.select("rank", "recpid", "distance")
