"""Stage one and similarity diagnostics: signatures, neighbours, similarity joins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.lists import non_blank_field
from segue.functions.minhash import DEFAULT_SEED, hash_parameters
from segue.operators import continuation as cont
from segue.operators import similarity as sim
from segue.operators import vocabulary as voc
from segue.operators.evaluation import seed_subset
from segue.operators.features import merge_features
from segue.plans.common import Search, load_corpus, load_queries, track_vocabulary
from segue.session import scratch_path
from segue.sources import schemas, sinks


def minhash_signatures(spark: SparkSession, data_dir: str, tables: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """(pid, signature) of every searchable corpus playlist."""
    s = Search(spark, data_dir, tables, seed)
    return s.corpus_sets().select("pid", "signature")


def batch_neighbors(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K, tables: int = 5,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to k nearest corpus playlists per query among its min-hash candidates."""
    return Search(spark, data_dir, tables, seed).neighbors(k)


def exact_neighbor_playlists(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """The k corpus playlists closest to each query by exact Jaccard distance."""
    return Search(spark, data_dir).neighbors(k, exact=True)


def find_neighbor_playlists(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            k: int = sim.DEFAULT_K) -> DataFrame:
    """Stage one: (pid, recpl) for every query.  Writes the neighbour table (empty lists
    kept) and the fitted feature vocabulary to ``out_dir`` and returns the table read back."""
    out_dir = out_dir or scratch_path(spark, "neighbors")
    s = Search(spark, data_dir)
    s.feature_vocab.write.mode("overwrite").parquet(os.path.join(out_dir, "feature_vocabulary"))
    table = sim.neighbor_lists(s.neighbors(k), s.queries)
    path = os.path.join(out_dir, "neighbors")
    sinks.write_array_table(table, path, "recpl")
    s.release()
    return sinks.read_array_table(spark, path, schemas.NEIGHBOR_TABLE, "recpl")


def neighbor_table_io(spark: SparkSession, data_dir: str, path: str | None = None, fmt: str = "csv",
                      k: int = sim.DEFAULT_K) -> DataFrame:
    """Write the neighbour table as Parquet or CSV and read it back with a declared schema."""
    path = path or scratch_path(spark, f"neighbor-table-{fmt}")
    s = Search(spark, data_dir)
    table = sim.neighbor_lists(s.neighbors(k), s.queries)
    sinks.write_array_table(table, path, "recpl", fmt)
    s.release()
    return sinks.read_array_table(spark, path, schemas.NEIGHBOR_TABLE, "recpl", fmt)


def describe_neighbors(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """Each query's neighbours with their title, edits, followers and length."""
    s = Search(spark, data_dir)
    info = s.corpus.select(F.col("pid").alias("recpid"), "name", "num_edits", "num_followers", "num_tracks")
    return s.neighbors(k).join(info, "recpid").select(
        "pid", "rank", "recpid", "distance", "name", "num_edits", "num_followers", "num_tracks")


def neighbor_count_distribution(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """(n_neighbors, queries): how many queries got each neighbour count, zero included."""
    s = Search(spark, data_dir)
    counts = s.neighbors(k).groupBy("pid").agg(F.count(F.lit(1)).alias("_n"))
    per_query = s.queries.select("pid").join(counts, "pid", "left").select(
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_neighbors"))
    return per_query.groupBy("n_neighbors").agg(F.count(F.lit(1)).cast("long").alias("queries"))


def neighbor_distance_histogram(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K, buckets: int = 11) -> DataFrame:
    """(bucket, lower, upper, exact, minhash): distances of the neighbours that both searches find.

    The buckets divide the range of the exact search; what min-hash finds beyond it is in the last.
    """
    s = Search(spark, data_dir)
    exact = s.neighbors(k, exact=True).select("distance").persist()
    lo, hi = exact.agg(F.min("distance"), F.max("distance")).first()
    count = 0 if lo is None else 1 if lo == hi else buckets
    place = F.least(F.floor((F.col("distance") - F.lit(lo)) * count / F.lit(hi - lo)), F.lit(count - 1)) if count > 1 else F.lit(0)
    both = exact.withColumn("exact", F.lit(True)).unionByName(s.neighbors(k).select("distance", F.lit(False).alias("exact")))
    found = {r[0]: r for r in both.groupBy(place.cast("int").alias("bucket")).agg(
        F.count_if("exact"), F.count_if(~F.col("exact"))).collect()} if count else {}
    exact.unpersist()
    s.release()
    edges = [lo + i * (hi - lo) / count for i in range(count)] + [hi]
    rows = [(i, edges[i], edges[i + 1], *(found[i][1:] if i in found else (0, 0))) for i in range(count)]
    return spark.createDataFrame(rows, "bucket int, lower double, upper double, exact long, minhash long")


def title_neighbors(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """The k nearest corpus playlists of every titled query by the words of their titles alone."""
    corpus, queries = (merge_features(df, tracks=False, artists=False)
                       for df in (load_corpus(spark, data_dir), load_queries(spark, data_dir)))
    vocab = voc.fit_vocabulary(corpus, min_df=2, size=2 ** 31 - 1)
    return sim.exact_neighbors(*(sim.item_sets(voc.index_sets(bag, vocab), 1) for bag in (queries, corpus)), k)


def _artist_sets(corpus, queries, min_terms):
    vocab = track_vocabulary(corpus, field="artist_uri").persist()

    def sets(df):
        bag = df.select("pid", non_blank_field("tracks", "artist_uri").alias("features"))
        return sim.item_sets(voc.index_sets(bag, vocab), min_terms)
    return sets(corpus), sets(queries)


def artist_neighbors(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K, tables: int = 5,
                     seed: int = DEFAULT_SEED, min_terms: int = sim.DEFAULT_MIN_TERMS) -> DataFrame:
    """Up to k nearest corpus playlists per query by their sets of artists."""
    corpus, queries = load_corpus(spark, data_dir), load_queries(spark, data_dir)
    cs, qs = _artist_sets(corpus, queries, min_terms)
    return sim.batch_neighbors(qs, cs, k, hash_parameters(tables, seed))


def artist_neighbor_votes(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """Artists ranked by entries over each query's artist-based neighbours."""
    corpus = load_corpus(spark, data_dir)
    neighbors = artist_neighbors(spark, data_dir, k)
    votes = cont.neighborhood_votes(neighbors, corpus, "artist_uri")
    from pyspark.sql import Window
    w = Window.partitionBy("pid").orderBy(F.col("votes").desc(), F.col("artist_uri").asc())
    return votes.select("pid", F.row_number().over(w).alias("rank"), "artist_uri", "votes")


def nearest_neighbors(spark: SparkSession, data_dir: str, key: int | None = None, k: int = sim.DEFAULT_K,
                      tables: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """(rank, recpid, distance): up to k min-hash candidates closest to playlist ``key``.

    Without a key the first searchable query (smallest pid) is used.
    """
    s = Search(spark, data_dir, tables, seed)
    if key is None:
        key = s.query_sets().agg(F.min("pid")).collect()[0][0]
        if key is None:
            key = s.queries.agg(F.min("pid")).collect()[0][0]
    cols = ["pid", "items", "n_items"]
    candidates = s.corpus_sets().select(*cols).unionByName(s.query_sets().select(*cols))
    return sim.nearest_neighbors(key, candidates, s.corpus_sets(), k, s.params)


def exact_similarity_join(spark: SparkSession, data_dir: str, threshold: float = 0.6,
                          drop_identical: bool = False) -> DataFrame:
    """All ordered pairs of corpus playlists closer than ``threshold``."""
    return sim.similarity_join(Search(spark, data_dir).corpus_sets(), threshold, drop_identical)


def approx_similarity_join(spark: SparkSession, data_dir: str, threshold: float = 0.6, tables: int = 5,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Pairs closer than ``threshold`` that also share a min-hash value."""
    s = Search(spark, data_dir, tables, seed)
    return sim.similarity_join(s.corpus_sets(), threshold, params=s.params)


STRATEGIES = ("random", "popular", "first")


def neighbor_yield(spark: SparkSession, data_dir: str, n: int = 5, k: int = sim.DEFAULT_K,
                   table_counts=(5, 10), seed: int = DEFAULT_SEED) -> DataFrame:
    """Neighbours found when corpus playlists are searched from n seed tracks.

    For every corpus playlist and seed strategy the n seeds form a track-only query
    that is searched against the other corpus playlists (track sets) with 5 and 10
    hash tables.  One row per (tables, strategy): queries, searched (queries with at
    least one in-vocabulary seed), mean neighbours, queries with none and with k.
    """
    corpus = load_corpus(spark, data_dir)
    vocab = track_vocabulary(corpus).persist()
    bag = corpus.select("pid", non_blank_field("tracks", "track_uri").alias("features"))
    corpus_sets = sim.item_sets(voc.index_sets(bag, vocab), 1).persist()
    seeds = seed_subset(corpus, vocab, n)
    seed_bags = seeds.groupBy("pid", "strategy").agg(F.collect_list("track_uri").alias("features")).persist()
    rows = []
    # Six independent searches; each reduces to one summary row, so they run as separate
    # jobs instead of one plan holding all six searches.
    for strategy in STRATEGIES:
        qbag = seed_bags.where(F.col("strategy") == strategy).select("pid", "features")
        qsets = sim.item_sets(voc.index_sets(qbag, vocab), 1)
        for tables in table_counts:
            found = sim.batch_neighbors(qsets, corpus_sets, k, hash_parameters(tables, seed), exclude_self=True)
            per_query = (qbag.select("pid").join(found.groupBy("pid").agg(F.count(F.lit(1)).alias("_n")), "pid", "left")
                         .join(qsets.select("pid", F.lit(1).alias("_s")), "pid", "left"))
            summary = per_query.agg(
                F.count(F.lit(1)).cast("long").alias("queries"),
                F.count("_s").cast("long").alias("searched"),
                F.avg(F.coalesce("_n", F.lit(0)).cast("double")).alias("mean_neighbors"),
                F.count_if(F.col("_n").isNull()).cast("long").alias("no_neighbors"),
                F.count_if(F.col("_n") == k).cast("long").alias("full_lists")).first()
            rows.append((tables, strategy, *summary))
    seed_bags.unpersist()
    corpus_sets.unpersist()
    out = corpus.sparkSession.createDataFrame(
        rows, "tables int, strategy string, queries long, searched long, mean_neighbors double, "
              "no_neighbors long, full_lists long")
    return out
