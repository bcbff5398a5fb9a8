"""Stage two: from neighbours to ranked, seed-free, backfilled track lists.

``continue_playlists`` is the flagship job: every query playlist gets ``n`` new
tracks.  It writes the recommendations table and the submission file, checks that
no query was lost and that no seed leaked into a list, and returns the lists as
(pid, rank, track_uri) read back from the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators import audit
from segue.operators import continuation as cont
from segue.operators import similarity as sim
from segue.plans.common import Search
from segue.session import scratch_path
from segue.sources import schemas, sinks

DEFAULT_TEAM = "segue"
DEFAULT_CONTACT = "playlists@example.org"


def recommendation_lists(search: Search, k: int = sim.DEFAULT_K, n: int = cont.DEFAULT_LIST_LENGTH,
                         pool_size: int = cont.DEFAULT_POOL_SIZE, exact: bool = False,
                         own_backfill: bool = False, shuffle_seed: int | None = None) -> DataFrame:
    """(pid, tracks) for every query: non-seed candidates by rank, then the pool."""
    neighbors = search.neighbors(k, exact=exact)
    seeds = search.seeds()
    cands = cont.candidate_lists(search.ranked_candidates(neighbors, limit=n, new=True))
    if own_backfill:
        widest = (seeds.groupBy("pid").count().agg(F.max("count")).collect()[0][0]) or 0
        pool_rows = search.track_vocab.orderBy("tid").limit(pool_size + widest)
        pool = F.array(*[F.lit(r[0]) for r in pool_rows.select("term").collect()]).cast("array<string>")
        return cont.fill_lists(search.queries, cands, pool, n, own_seeds=seeds, pool_size=pool_size)
    pool = cont.pool_array(cont.backfill_pool(search.track_vocab, search.queries, pool_size))
    return cont.fill_lists(search.queries, cands, pool, n, shuffle_seed=shuffle_seed)


def persist_lists(spark: SparkSession, lists: DataFrame, out_dir: str) -> DataFrame:
    """Write the recommendations table to ``out_dir`` and read it back."""
    path = os.path.join(out_dir, "recommendations")
    sinks.write_array_table(lists, path, "tracks")
    return sinks.read_array_table(spark, path, schemas.RECOMMENDATIONS, "tracks")


def check_lists(lists: DataFrame, queries: DataFrame) -> None:
    """Fail the job if a query has no row or a seed leaked into its list; a list may be empty."""
    lost = queries.select("pid").join(lists, "pid", "left_anti")
    leaked = cont.explode_lists(lists).join(cont.seed_tracks(queries), ["pid", "track_uri"])
    both = (lost.select(F.lit("lost").alias("check")).unionByName(leaked.select(F.lit("leaks").alias("check")))
            .groupBy("check").count().collect())
    counts = {r["check"]: r["count"] for r in both}
    lost, leaks = counts.get("lost", 0), counts.get("leaks", 0)
    if lost or leaks:
        raise RuntimeError(f"continuation check failed: {lost} queries lost, {leaks} seeds leaked")


def continue_playlists(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       k: int = sim.DEFAULT_K, n: int = cont.DEFAULT_LIST_LENGTH,
                       team: str = DEFAULT_TEAM, contact: str = DEFAULT_CONTACT,
                       shared: Search | None = None) -> DataFrame:
    """Flagship: n new tracks for every query, written as a table and a submission file.

    A ``shared`` search over the same tables is used as it is; its owner releases it.
    """
    out_dir = out_dir or scratch_path(spark, "continuation")
    search = shared or Search(spark, data_dir)
    lists = persist_lists(spark, recommendation_lists(search, k, n), out_dir)
    check_lists(lists, search.queries)
    sinks.write_submission(sinks.submission_text(lists, team, contact), os.path.join(out_dir, "submission"))
    if shared is None:
        search.release()
    return cont.explode_lists(lists)


def continue_playlists_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             k: int = sim.DEFAULT_K, n: int = cont.DEFAULT_LIST_LENGTH,
                             shared: Search | None = None) -> DataFrame:
    """The continuation with exact nearest neighbours instead of min-hash candidates."""
    out_dir = out_dir or scratch_path(spark, "continuation-exact")
    search = shared or Search(spark, data_dir)
    lists = persist_lists(spark, recommendation_lists(search, k, n, exact=True), out_dir)
    if shared is None:
        search.release()
    return cont.explode_lists(lists)


def continue_playlists_own_backfill(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K,
                                    n: int = cont.DEFAULT_LIST_LENGTH) -> DataFrame:
    """Continuation whose filler skips only the query's own seeds."""
    search = Search(spark, data_dir)
    return cont.explode_lists(recommendation_lists(search, k, n, own_backfill=True))


def shuffle_backfill(spark: SparkSession, data_dir: str, seed: int = 7, k: int = sim.DEFAULT_K,
                     n: int = cont.DEFAULT_LIST_LENGTH) -> DataFrame:
    """Continuation whose pool part is permuted per query (same seed, same order)."""
    search = Search(spark, data_dir)
    return cont.explode_lists(recommendation_lists(search, k, n, shuffle_seed=seed))


def neighborhood_votes(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """(pid, track_uri, votes): entries of each track over a query's neighbours."""
    search = Search(spark, data_dir)
    return search.votes(search.neighbors(k))


def hot_tracks(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """Every query's voted vocabulary tracks ranked by votes, seeds kept, no backfill."""
    search = Search(spark, data_dir)
    return search.ranked_candidates(search.neighbors(k))


def backfill_pool(spark: SparkSession, data_dir: str, size: int = cont.DEFAULT_POOL_SIZE) -> DataFrame:
    """(position, track_uri, tid): popular tracks that are a seed of no query."""
    search = Search(spark, data_dir)
    return cont.backfill_pool(search.track_vocab, search.queries, size)


def _stages(search: Search, k: int):
    searched = search.query_sets().select("pid")
    neighbors = search.neighbors(k).persist()
    ranked = search.ranked_candidates(neighbors)
    fresh = search.ranked_candidates(neighbors, new=True)
    return searched, neighbors, ranked, fresh


def missing_playlists(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """(pid, reason) for queries without any non-seed candidate, first reason that applies."""
    search = Search(spark, data_dir)
    searched, neighbors, ranked, fresh = _stages(search, k)

    def flag(df, name):
        return df.select("pid").distinct().withColumn(name, F.lit(True))
    q = (search.queries.select("pid").join(flag(searched, "_s"), "pid", "left")
         .join(flag(neighbors, "_n"), "pid", "left").join(flag(ranked, "_c"), "pid", "left")
         .join(flag(fresh, "_f"), "pid", "left"))
    reason = (F.when(F.col("_s").isNull(), "not_searched").when(F.col("_n").isNull(), "no_neighbours")
              .when(F.col("_c").isNull(), "no_vocab_candidates").when(F.col("_f").isNull(), "only_seeds"))
    return q.select("pid", reason.alias("reason")).where(F.col("reason").isNotNull())


def stage_coverage(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K,
                   n: int = cont.DEFAULT_LIST_LENGTH) -> DataFrame:
    """Distinct queries surviving each stage; 'final' must equal 'queries'."""
    search = Search(spark, data_dir)
    searched, neighbors, ranked, fresh = _stages(search, k)
    final = cont.explode_lists(recommendation_lists(search, k, n))
    return audit.stage_coverage([("queries", search.queries), ("searched", searched),
                                 ("with_neighbours", neighbors), ("with_candidates", ranked),
                                 ("with_new_candidates", fresh), ("final", final)])


def short_lists(spark: SparkSession, data_dir: str, n: int = cont.DEFAULT_LIST_LENGTH,
                k: int = sim.DEFAULT_K) -> DataFrame:
    """Queries whose final list is shorter than n."""
    search = Search(spark, data_dir)
    return audit.short_lists(recommendation_lists(search, k, n), search.queries, n)


def validate_recommendations(spark: SparkSession, data_dir: str, n: int = cont.DEFAULT_LIST_LENGTH,
                             k: int = sim.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Per-query audit of the final lists (length, repeats, blanks, unknown tracks, leaks).

    The audit is written to ``out_dir`` with the overall verdict (true if all rows are ok) and
    read back.
    """
    search = Search(spark, data_dir)
    known = search.corpus.select(F.explode(F.col("tracks.track_uri")).alias("track_uri")).distinct()
    out_dir = out_dir or scratch_path(spark, "validation")
    audit.validate_lists(recommendation_lists(search, k, n), search.queries, search.seeds(), known, n) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    report = spark.read.parquet(os.path.join(out_dir, "report"))
    spark.range(1).select(F.lit(audit.verdict(report)).alias("verdict")).write.mode("overwrite").parquet(os.path.join(out_dir, "verdict"))
    return report


def seed_hits(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K,
              n: int = cont.DEFAULT_LIST_LENGTH) -> DataFrame:
    """Seeds found in the final lists, with their ranks (a correct job gives none)."""
    search = Search(spark, data_dir)
    ranked = cont.explode_lists(recommendation_lists(search, k, n))
    return audit.seed_hits(ranked, search.seeds())


def write_recommendations(spark: SparkSession, data_dir: str, path: str | None = None, fmt: str = "parquet",
                          k: int = sim.DEFAULT_K, n: int = cont.DEFAULT_LIST_LENGTH) -> DataFrame:
    """(pid, tracks) written to ``path`` as Parquet or CSV and read back."""
    path = path or scratch_path(spark, f"recommendations-{fmt}")
    search = Search(spark, data_dir)
    sinks.write_array_table(recommendation_lists(search, k, n), path, "tracks", fmt)
    search.release()
    return sinks.read_array_table(spark, path, schemas.RECOMMENDATIONS, "tracks", fmt)


def write_submission(spark: SparkSession, data_dir: str, path: str | None = None, team: str = DEFAULT_TEAM,
                     contact: str = DEFAULT_CONTACT, track: str = "main", k: int = sim.DEFAULT_K,
                     n: int = cont.DEFAULT_LIST_LENGTH) -> DataFrame:
    """(line_no, text) of the submission file, written to ``path`` as one text file."""
    path = path or scratch_path(spark, "submission")
    lists = recommendation_lists(Search(spark, data_dir), k, n)
    lines = sinks.submission_lines(lists, team, contact, track).persist()
    sinks.write_submission(lines, path)
    return lines
