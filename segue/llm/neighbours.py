"""Exact nearest neighbours by inner product: a block matrix join on 8-bit vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates in a block, on average, and queries compared with them at once.
BLOCK_ROWS = 4096
QUERY_ROWS = 512


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit whole numbers times a scale, with the lengths of rows and rounding errors.

    The whole numbers are kept as floats: their products and sums stay exact there (up to some
    thousand dimensions in single precision), and matrix products of floats are much faster.
    """
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1.0
    whole = np.rint(x / scale[:, None])
    kind = np.float32 if x.shape[1] <= 1000 else np.float64
    return whole.astype(kind), scale, np.linalg.norm(x, axis=1), np.linalg.norm(x - whole * scale[:, None], axis=1)


class _Block:
    """Candidate vectors, quantised once and compared with batches of queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.whole, self.scale, self.length, self.error = _quantise(self.rows)

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, list[float], list[int]]]:
        """For each query its k best candidates here, best first, ties to the smaller id."""
        whole, scale, length, error = _quantise(queries)
        about = (whole @ self.whole.T) * scale[:, None] * self.scale
        # |q.c - q'.c'| <= |q| |c - c'| + |q - q'| |c'|, with |c'| <= |c| + |c - c'|; the last part is for rounding.
        bound = length[:, None] * self.error + error[:, None] * (self.length + self.error)
        bound += 1e-6 * length[:, None] * self.length
        about[ids[:, None] == self.ids] = -np.inf  # a query is not its own neighbour
        low = about - bound
        least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(ids), -np.inf)
        for i in range(len(ids)):
            kept = np.flatnonzero((about[i] + bound[i] >= least[i]) & (about[i] > -np.inf))
            exact = (self.rows[kept] * queries[i]).sum(axis=1)
            order = np.argsort(-exact, kind="stable")[:k]
            yield int(ids[i]), exact[order].tolist(), self.ids[kept[order]].tolist()


def _search(k: int):
    """Walk through blocks: the candidates of each come first, then all queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for batch in batches:
            size, part, query, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            values, offsets = batch.column(4).values.to_numpy(zero_copy_only=False), batch.column(4).offsets.to_numpy()
            cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(part) != 0) | (np.diff(query) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if a == b:
                    continue
                if key != (size[a], part[a]):
                    key, parts, block = (size[a], part[a]), [], None
                rows = values[offsets[a]:offsets[b]].reshape(b - a, size[a]).astype(np.float64)
                if not query[a]:
                    parts.append((ids[a:b], rows))
                    continue
                if block is None and parts:
                    block = _Block(*(np.concatenate(x) for x in zip(*parts)))
                for c in range(0, b - a if parts else 0, QUERY_ROWS):
                    found = list(block.best(ids[a:b][c:c + QUERY_ROWS], rows[c:c + QUERY_ROWS], k))
                    yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.float64())),
                                                      pa.array([f[2] for f in found], pa.list_(pa.int64()))], ["query", "scores", "ids"])

    return run


def _merge(k: int):
    """Merge the lists that each query has from the blocks in a heap of k entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, scores, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                heap = heaps.setdefault(query, [])
                for entry in zip(scores, (-i for i in ids)):
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
                    else:
                        break  # the rest of the list is further away
        rows = [(q, n, -i, s) for q, heap in heaps.items() for n, (s, i) in enumerate(sorted(heap, reverse=True), 1)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["query", "rank", "id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query, rank, id, score): the k rows with the largest inner product with each query row.

    Candidates are all rows but those with the query's own id; ties go to the smaller id.  The
    candidates lie in blocks, and every block meets all queries.  8-bit products bound each
    inner product from both sides; only pairs that may be among the block's k best are
    computed again, in double precision, so the result is exact.  Vectors that are null, empty
    or zero or that hold null or non-finite components take no part, nor do null ids; vectors
    of different lengths are no neighbours.  Repeated ids count once, with the smallest vector.
    """
    whole = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("query")).where(
        "id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity') and not isnan(x)) and exists(v, x -> x <> 0)")
    rows = whole.groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query")).withColumn("size", F.size("v"))
    # One row for each length of vector; the number of blocks grows with the rows.
    blocks = {r["size"]: -(-r["count"] // BLOCK_ROWS) for r in rows.groupBy("size").count().collect()}
    count = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))[F.col("size")] if blocks else F.lit(1)
    own = rows.select("size", F.pmod(F.xxhash64("id"), count).cast("int").alias("part"), F.lit(0).alias("query"), "id", "v")
    asked = rows.where("query").select("size", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias("part"),
                                       F.lit(1).alias("query"), "id", "v")
    dealt = own.union(asked).repartition("size", "part").sortWithinPartitions("size", "part", "query")
    found = dealt.mapInArrow(_search(k), "query long, scores array<double>, ids array<long>")
    return found.repartition("query").mapInArrow(_merge(k), "query long, rank int, id long, score double")
