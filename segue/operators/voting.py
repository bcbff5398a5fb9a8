"""Votes of neighbour playlists, counted and ranked in the task that has all of a query's neighbours.

Each neighbour sends its list of track ids once, so the votes are no rows of a table before they are
counted, and only ranked tracks leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.id_lists import by_playlist, keys, list_values


def ranked_votes(neighbors: DataFrame, lists: DataFrame, seeds: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """(pid, rank, tid, votes): tracks by votes descending, then tid ascending.

    Every entry of the neighbours' ``lists`` (recpid, tids) is a vote.  ``seeds`` (pid, tids) are left
    out before ranking; ``limit`` keeps only the first ranks of each query.
    """
    def rank(rows: pa.RecordBatch) -> pa.RecordBatch:
        pids, seeded = rows.column(0).to_numpy(), rows.column(1).to_numpy() == 0
        queries, place = np.unique(pids, return_inverse=True)
        tids, sizes = list_values(rows.column(2))
        tracks, taken = keys(np.repeat(place, sizes), tids), np.repeat(seeded, sizes)
        found, votes = np.unique(tracks[~taken], return_counts=True)
        fresh = np.isin(found, tracks[taken], invert=True)
        found, votes = found[fresh], votes[fresh]
        owner = found >> 32
        # The tracks are in order of query and id, which a stable sort keeps among equal votes.
        order = np.argsort(owner * (votes.max(initial=0) + 1) - votes, kind="stable")
        ranks = np.arange(1, len(owner) + 1) - np.searchsorted(owner, owner)
        kept = slice(None) if limit is None else ranks <= limit
        order = order[kept]
        return pa.RecordBatch.from_arrays([pa.array(queries[owner[kept]]), pa.array(ranks[kept].astype(np.int32)),
                                           pa.array((found[order] & 0xFFFFFFFF).astype(np.int32)), pa.array(votes[order].astype(np.int64))],
                                          ["pid", "rank", "tid", "votes"])

    rows = neighbors.select("pid", "recpid").join(lists, "recpid").select("pid", F.lit(1).alias("kind"), "tids")
    if seeds is not None:
        rows = rows.unionByName(seeds.select("pid", F.lit(0).alias("kind"), "tids"))
    # Both sides may lie by pid already, each in its own partitions; a hash of pid is always dealt anew.
    return rows.repartition(F.xxhash64("pid")).sortWithinPartitions("pid").mapInArrow(
        by_playlist(rank), "pid long, rank int, tid int, votes long")
