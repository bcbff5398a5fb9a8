"""Nearest sets by exact Jaccard distance: blocks of the corpus, each with an inverted index in its task.

The corpus lies in blocks of bounded size, and every query meets every block.  So what is shuffled
are the sets, a few times, and the k nearest of each query; the pairs that share an index are only
counted in numpy arrays inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.id_lists import by_playlist, list_values

#: Corpus sets in a block, on average: the index of a block is held in the memory of a task.
BLOCK_SETS = 250_000


class _Block:
    """Corpus sets ordered by id, with the rows that hold each item."""

    def __init__(self, ids: np.ndarray, items: np.ndarray, sizes: np.ndarray, signatures: np.ndarray):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.sizes, self.signatures = ids[order], sizes[order], signatures[order]
        held = (items.astype(np.int64) << 32) | np.repeat(place, sizes)
        held.sort()
        self.rows = (held & 0xFFFFFFFF).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(items))])
        # For each hash table the rows in order of their value: those of one value lie together.
        self.buckets = [np.argsort(table, kind="stable") for table in self.signatures.T]
        self.values = [table[rows] for table, rows in zip(self.signatures.T, self.buckets)]

    def nearest(self, items: np.ndarray, signature: np.ndarray, k: int, without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """(distances, ids) of the k nearest sets that share an item, and a min-hash value if there are any; ties by id."""
        known = items[items < len(self.starts) - 1]
        holders = [self.rows[a:b] for a, b in zip(self.starts[known], self.starts[known + 1])]
        shared = np.bincount(np.concatenate(holders) if holders else self.rows[:0], minlength=len(self.ids))
        if without is not None:
            shared[np.searchsorted(self.ids, without):np.searchsorted(self.ids, without, "right")] = 0
        if len(signature):
            met = np.unique(np.concatenate([rows[slice(*np.searchsorted(values, [value, value + 1]))]
                                            for rows, values, value in zip(self.buckets, self.values, signature)]))
            rows = met[shared[met] > 0]
        else:
            rows = self._closest(shared, len(items), k)
        distance = self._distances(rows, shared, len(items))
        if len(rows) > k:
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
            rows, distance = rows[near], distance[near]
        order = np.argsort(distance, kind="stable")[:k]
        return distance[order], self.ids[rows[order]]

    def _distances(self, rows: np.ndarray, shared: np.ndarray, size: int) -> np.ndarray:
        return 1.0 - shared[rows] / (size + self.sizes[rows] - shared[rows])

    def _closest(self, shared: np.ndarray, size: int, k: int) -> np.ndarray:
        """Rows that may be among the k nearest, by the number of items that they share.

        A set that shares n items has a similarity of n / size at most.  So the k-th similarity among
        those that share most tells how many items the others have to share.
        """
        reached = np.cumsum(np.bincount(shared)[::-1])[::-1]  # sets that share so many items or more
        most = max(1, int(np.searchsorted(-reached, -k, "right")) - 1)
        rows = np.flatnonzero(shared >= most)
        if len(rows) < k or most == 1:
            return rows
        last = np.partition(self._distances(rows, shared, size), k - 1)[k - 1]
        return np.flatnonzero(shared >= max(1, np.ceil((1 - last) * size - 1e-6)))


def _search(k: int, exclude_self: bool):
    """Search one block in a task: its corpus sets come first, then the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, block = [], None
        for batch in batches:
            asked, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            (items, sizes), (hashes, tables) = list_values(batch.column(2)), list_values(batch.column(3))
            first, ends = int(np.searchsorted(asked, 1)), np.concatenate([[0], np.cumsum(sizes)])
            signatures = hashes.reshape(len(ids), tables[0] if len(ids) else 0)
            if first:
                parts.append((ids[:first], items[:ends[first]], sizes[:first], signatures[:first]))
            if first == len(ids) or not parts and block is None:
                continue
            if block is None:
                block, parts = _Block(*(np.concatenate(x) for x in zip(*parts))), []
            found = [block.nearest(items[ends[i]:ends[i + 1]], signatures[i], k, ids[i] if exclude_self else None) for i in range(first, len(ids))]
            offsets = np.concatenate([[0], np.cumsum([len(d) for d, _ in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(ids[first:]), *(pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in zip(*found))],
                                             ["pid", "distances", "recpids"])

    return run


def _merge(k: int):
    """The k nearest of all blocks."""
    def merge(rows: pa.RecordBatch) -> pa.RecordBatch:
        pids, place = np.unique(rows.column(0).to_numpy(), return_inverse=True)
        (distances, sizes), (ids, _) = list_values(rows.column(1)), list_values(rows.column(2))
        owner = np.repeat(place, sizes)
        order = np.lexsort((ids, distances, owner))
        owner = owner[order]
        ranks = np.arange(1, len(owner) + 1) - np.searchsorted(owner, owner)
        near = ranks <= k
        order = order[near]
        return pa.RecordBatch.from_arrays([pa.array(pids[owner[near]]), pa.array(ranks[near].astype(np.int32)), pa.array(ids[order]), pa.array(distances[order])],
                                          ["pid", "rank", "recpid", "distance"])

    return by_playlist(merge)


def nearest_sets(queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    """(pid, rank, recpid, distance): the k corpus sets nearest to each query, ties by recpid.

    Both sides have (pid, items) with distinct items.  Only sets that share an item are
    neighbours; if both sides have a ``signature``, they must share a value in one of its places too.
    """
    blocks = corpus.count() // BLOCK_SETS + 1
    # Few blocks are searched by several tasks each, with a part of the queries.
    parts = -(-2 * corpus.sparkSession.sparkContext.defaultParallelism // blocks)
    signed = "signature" in queries.columns and "signature" in corpus.columns

    def rows(sets: DataFrame, asked: int, block, part) -> DataFrame:
        signature = F.col("signature") if signed else F.array()
        return sets.select((block * parts + part).cast("int").alias("_cell"), F.lit(asked).alias("asked"), F.col("pid").cast("long").alias("pid"),
                           F.col("items").cast("array<int>").alias("items"), signature.cast("array<long>").alias("signature"))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("pid"), F.lit(n))

    both = rows(corpus.withColumn("_part", every(parts)), 0, dealt(blocks), F.col("_part")).unionByName(
        rows(queries.withColumn("_block", every(blocks)), 1, F.col("_block"), dealt(parts)))
    cells = both.repartitionById(blocks * parts, "_cell").sortWithinPartitions("asked").drop("_cell")
    found = cells.mapInArrow(_search(k, exclude_self), "pid long, distances array<double>, recpids array<long>")
    return found.repartition("pid").sortWithinPartitions("pid").mapInArrow(_merge(k), "pid long, rank int, recpid long, distance double")
