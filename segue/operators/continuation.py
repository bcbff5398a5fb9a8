"""Playlist continuation: neighbour votes, seed removal, popularity backfill.

A query's neighbours vote for the tracks on their lists (every entry is one vote).
Voted tracks that are in the track vocabulary are ranked by votes, ties going to
the more popular track (smaller tid).  The query's own seeds are removed, and the
list is filled up from a pool of popular tracks.  Lists are built as arrays of at
most ``n`` entries per query, so no group is larger than the output itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.lists import is_blank

DEFAULT_LIST_LENGTH = 500
DEFAULT_POOL_SIZE = 600


def seed_tracks(queries: DataFrame) -> DataFrame:
    """Distinct (pid, track_uri) seeds of each query, blanks skipped."""
    return (queries.select("pid", F.explode(F.col("tracks.track_uri")).alias("track_uri"))
            .where(~is_blank("track_uri")).distinct())


def seed_copies(queries: DataFrame) -> DataFrame:
    """(pid, track_uri, copies): each distinct seed with how often it is repeated."""
    return (queries.select("pid", F.explode(F.col("tracks.track_uri")).alias("track_uri"))
            .where(~is_blank("track_uri"))
            .groupBy("pid", "track_uri").agg(F.count(F.lit(1)).alias("copies")))


def playlist_track_counts(corpus: DataFrame) -> DataFrame:
    """(recpid, track_uri, n): entries per corpus playlist and track, combined once so
    the vote join carries one row per distinct track of a neighbour."""
    return (corpus.select(F.col("pid").alias("recpid"), F.explode(F.col("tracks.track_uri")).alias("track_uri"))
            .where(~is_blank("track_uri"))
            .groupBy("recpid", "track_uri").agg(F.count(F.lit(1)).alias("n")))


def neighborhood_votes(neighbors: DataFrame, corpus: DataFrame, field: str = "track_uri") -> DataFrame:
    """(pid, <field>, votes): entries over each query's neighbour lists (repeats count)."""
    per_list = (corpus.select(F.col("pid").alias("recpid"), F.explode(F.col("tracks")[field]).alias(field))
                .where(~is_blank(field))
                .groupBy("recpid", field).agg(F.count(F.lit(1)).alias("n")))
    return votes_from_counts(neighbors, per_list, field)


def votes_from_counts(neighbors: DataFrame, per_list: DataFrame, field: str = "track_uri") -> DataFrame:
    """Votes from per-playlist entry counts (recpid, <field>, n)."""
    return (neighbors.select("pid", "recpid").join(per_list, "recpid")
            .groupBy("pid", field).agg(F.sum("n").cast("long").alias("votes")))


def rank_candidates(votes: DataFrame, track_vocab: DataFrame, limit: int | None = None) -> DataFrame:
    """(pid, rank, track_uri, votes, tid): voted tracks in the vocabulary, by votes
    descending then tid ascending.  ``limit`` keeps only the first ranks per query."""
    scored = votes.join(track_vocab.select(F.col("term").alias("track_uri"), "tid"), "track_uri")
    w = Window.partitionBy("pid").orderBy(F.col("votes").desc(), F.col("tid").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("pid", "rank", "track_uri", "votes", "tid")


def remove_seeds(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Candidates that are not among the query's own seeds."""
    return candidates.join(seeds.select("pid", "track_uri"), ["pid", "track_uri"], "left_anti")


def backfill_pool(track_vocab: DataFrame, queries: DataFrame, size: int = DEFAULT_POOL_SIZE) -> DataFrame:
    """(position, track_uri, tid): the most popular tracks that are a seed of no query."""
    all_seeds = seed_tracks(queries).select(F.col("track_uri").alias("term")).distinct()
    free = track_vocab.join(all_seeds, "term", "left_anti")
    top = free.orderBy("tid").limit(size)
    return top.select(F.row_number().over(Window.orderBy("tid")).cast("int").alias("position"),
                      F.col("term").alias("track_uri"), "tid")


def pool_array(pool: DataFrame) -> Column:
    """The pool as a literal array column, in order.

    The pool has at most ``size`` rows (a parameter, 600 by default), so bringing it to
    the driver and inlining it is bounded; every query then appends the same array.
    """
    tracks = [r[0] for r in pool.orderBy("position").select("track_uri").collect()]
    return F.array(*[F.lit(t) for t in tracks]).cast("array<string>")


def candidate_lists(ranked: DataFrame) -> DataFrame:
    """(pid, cands): each query's ranked tracks as one ordered array."""
    return (ranked.groupBy("pid")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "track_uri"))).alias("_c"))
            .select("pid", F.col("_c.track_uri").alias("cands")))


def fill_lists(queries: DataFrame, cands: DataFrame, pool: Column, n: int = DEFAULT_LIST_LENGTH,
               own_seeds: DataFrame | None = None, pool_size: int = DEFAULT_POOL_SIZE,
               shuffle_seed: int | None = None) -> DataFrame:
    """(pid, tracks): candidates, then the pool, first occurrence kept, cut to ``n``.

    Every query appears (queries without candidates get the pool alone).  With
    ``own_seeds`` the pool excludes only that query's seeds; ``pool`` must then hold
    enough tracks to leave ``pool_size`` after removing any query's seeds.  With
    ``shuffle_seed`` the pool part is permuted per query by a hash of
    (seed, pid, track), so reruns agree.
    """
    base = queries.select("pid").join(cands, "pid", "left")
    cand_col = F.coalesce(F.col("cands"), F.array().cast("array<string>"))
    filler = pool
    if own_seeds is not None:
        per_query = own_seeds.groupBy("pid").agg(F.collect_set("track_uri").alias("_own"))
        base = base.join(per_query, "pid", "left")
        own = F.coalesce(F.col("_own"), F.array().cast("array<string>"))
        filler = F.slice(F.array_except(pool, own), 1, pool_size)
    cand_col = F.slice(cand_col, 1, n)
    # array_except keeps the order of its first argument and uses a hash set, so the
    # pool is filtered in one pass instead of comparing every pair.
    filler = F.array_except(filler, cand_col)
    filler = F.slice(filler, 1, F.greatest(F.lit(n) - F.size(cand_col), F.lit(0)))
    if shuffle_seed is not None:
        keyed = F.transform(filler, lambda t: F.struct(
            F.xxhash64(F.lit(shuffle_seed), F.col("pid"), t).alias("k"), t.alias("t")))
        filler = F.transform(F.array_sort(keyed), lambda s: s["t"])
    tracks = F.concat(cand_col, filler)
    return base.select("pid", tracks.alias("tracks"))


def explode_lists(lists: DataFrame) -> DataFrame:
    """(pid, rank, track_uri) with 1-based rank; empty lists give no rows."""
    return lists.select("pid", F.posexplode("tracks").alias("_p", "track_uri")).select(
        "pid", (F.col("_p") + 1).cast("int").alias("rank"), "track_uri")


def neighbor_tracks(neighbors: DataFrame, corpus: DataFrame) -> DataFrame:
    """(pid, recpid, rank, pos, track_uri): every entry of every neighbour's list."""
    entries = corpus.select(F.col("pid").alias("recpid"), F.posexplode(F.col("tracks.track_uri")).alias("pos", "track_uri"))
    return neighbors.select("pid", "recpid", "rank").join(entries, "recpid")
