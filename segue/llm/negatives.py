"""Hard negatives for training embeddings, found by the threshold algorithm.

An anchor's positives are the best rows with its label.  The hard negatives of a positive are the
best rows with another label whose score lies in a window just below that of the positive.

The rows lie in blocks.  A block keeps, for every dimension, its rows sorted by that component.  An
anchor reads all lists side by side, from the end that suits the sign of its own component, and
scores each row when it first comes up.  Rows that it has not met cannot score more than the
anchor's product with the last components read, so it stops once this threshold is below the last
place that it has to fill.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.tables import stored

#: Rows in a block, on average.  Each block is one task's work and gets a copy of every anchor, so smaller
#: blocks keep more tasks busy and larger ones copy less.
BLOCK_ROWS = 1 << 13
#: Entries that an anchor first reads of each list; every further step doubles what it has read.
FIRST_STEP = 16
#: Whole numbers up to this one are exact in double precision, and so are their sums.
EXACT = 1 << 53
#: Scores beyond this one count as this one, so that a hundred of it still fits in 64 bits.
LARGEST = 1 << 56


class _Block:
    """Rows of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.lists = np.argsort(self.rows, axis=0, kind="stable").astype(np.int32)
        self.largest = np.abs(self.rows).sum(axis=1).max()

    def _products(self, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers, by Python integers where doubles could round."""
        if self.largest * np.abs(anchor).max() < EXACT:
            return (self.rows[at] @ anchor).astype(np.int64)
        exact = [int(x) for x in anchor]
        sums = (sum(int(x) * y for x, y in zip(row, exact)) for row in self.rows[at])
        return np.array([max(-LARGEST, min(LARGEST, x)) for x in sums], np.int64)

    def seen(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """New rows (places, scores) at each step of sorted access, and the threshold after it."""
        dims = np.flatnonzero(anchor)
        if not dims.size:  # all rows score zero
            yield np.arange(len(self.ids)), np.zeros(len(self.ids), np.int64), -np.inf
            return
        met = np.zeros(len(self.ids), bool)
        depth, step = 0, FIRST_STEP
        falling = anchor[dims] > 0
        while not met.all():
            end = min(depth + step, len(self.ids))
            ranks = np.arange(depth, end)[:, None]
            entries = self.lists[np.where(falling, len(self.ids) - 1 - ranks, ranks), dims]
            fresh = np.zeros(len(self.ids), bool)
            fresh[entries.ravel()] = True
            new = np.flatnonzero(fresh & ~met)
            met |= fresh
            last = self.rows[entries[-1], dims]
            bound = float(anchor[dims] @ last)
            bound += 1e-9 * float(np.abs(anchor[dims]) @ np.abs(last))  # for rounding of huge components
            yield new, self._products(new, anchor), -np.inf if met.all() else bound
            depth, step = end, end


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k best: higher scores first, ties to the smaller place."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else -LARGEST
    kept = np.flatnonzero(scores >= least)
    return kept[np.lexsort((places[kept], -scores[kept]))[:k]]


def _positives(block: _Block, anchor: tuple, k: int) -> Iterator[tuple]:
    """The k best rows with the anchor's label, but for its own: (0, id, score) each."""
    own, label, vector, _ = anchor
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for new, products, bound in block.seen(vector):
        fits = (block.labels[new] == label) & (block.ids[new] != own)
        places, scores = np.append(places, new[fits]), np.append(scores, products[fits])
        best = _best(places, scores, k)
        places, scores = places[best], scores[best]
        if len(places) == k and bound < scores[-1]:
            break
    yield from ((0, int(block.ids[p]), int(s)) for p, s in zip(places, scores))


def _negatives(low: int, high: int):
    """Search the k best rows of other labels in the window of each positive of an anchor."""
    def search(block: _Block, anchor: tuple, k: int) -> Iterator[tuple]:
        _, label, vector, tops = anchor
        tops = [top for top in tops if low * top <= high * top]
        found = {top: (np.empty(0, np.int64), np.empty(0, np.int64)) for top in tops}
        open_tops = list(tops)
        for new, products, bound in block.seen(vector):
            other = block.labels[new] != label
            new, products = new[other], products[other]
            for top in list(open_tops):
                fits = (100 * products >= low * top) & (100 * products <= high * top)
                places, scores = found[top]
                places, scores = np.append(places, new[fits]), np.append(scores, products[fits])
                best = _best(places, scores, k)
                found[top] = places, scores = places[best], scores[best]
                # Nothing better can come, or nothing that reaches the window at all.
                if (len(places) == k and bound < scores[-1]) or 100 * bound < low * top:
                    open_tops.remove(top)
            if not open_tops:
                break
        for top, (places, scores) in found.items():
            yield from ((top, int(block.ids[p]), int(s)) for p, s in zip(places, scores))

    return search


def _walk(search: Callable, k: int):
    """Go through blocks: the rows of each one come first, then all anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for batch in batches:
            size, part, asks, ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            flat, offsets = batch.column(5).values.to_numpy(zero_copy_only=False), batch.column(5).offsets.to_numpy()
            cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(part) != 0) | (np.diff(asks) != 0)) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if a == b:
                    continue
                if key != (size[a], part[a]):
                    key, parts, block = (size[a], part[a]), [], None
                rows = flat[offsets[a]:offsets[b]].reshape(b - a, size[a])
                if not asks[a]:
                    parts.append((ids[a:b], labels[a:b], rows))
                    continue
                if block is None and parts:
                    block = _Block(*(np.concatenate(x) for x in zip(*parts)))
                for i in range(b - a if parts else 0):
                    anchor = ids[a + i], labels[a + i], rows[i], batch.column(6)[a + i].as_py()
                    found += [(int(anchor[0]), *hit) for hit in search(block, anchor, k)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(4)],
                                             ["anchor", "top", "id", "score"])

    return run


def _search(rows: DataFrame, anchors: DataFrame, blocks: dict[int, int], search: Callable, k: int) -> DataFrame:
    """(anchor, top, id, score, rank): the k best rows for each anchor and window over all blocks."""
    count = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))[F.col("size")] if blocks else F.lit(1)
    own = rows.select("size", F.pmod(F.xxhash64("id"), count).cast("int").alias("part"), F.lit(0).alias("asks"),
                      "id", "label", "v", F.lit(None).cast("array<long>").alias("tops"))
    asked = anchors.select("size", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias("part"),
                           F.lit(1).alias("asks"), "id", "label", "v", "tops")
    dealt = own.union(asked).repartition("size", "part").sortWithinPartitions("size", "part", "asks")
    found = dealt.mapInArrow(_walk(search, k), "anchor long, top long, id long, score long")
    # At most k rows for each anchor, window and block are left to be ranked.
    order = F.expr("row_number() over (partition by anchor, top order by score desc, id)")
    return found.withColumn("rank", order).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score) of every anchor.

    Components become whole numbers, floor(``scale`` * x); a score is the inner product of them, and
    ties go to the smaller id.  Negatives of a positive score ``low`` to ``high`` per cent of it.
    The search is exact.  Rows take no part if their id, label or vector is null, or a component is
    null, infinite or no number.  Repeated ids count once, with the smallest vector and label; vectors
    of different lengths never meet.
    """
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    fit = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).alias("x"), whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).where(
        "id is not null and label is not null and size(x) > 0 and forall(x, c -> c is not null and abs(c) < double('infinity') and not isnan(c))")
    best = F.min(F.struct("v", "label"))
    rows = stored(fit.groupBy("id").agg(best.alias("row"), F.max("asks").alias("asks")).select(
        "id", "row.*", "asks", F.size("row.v").alias("size")), "vectors")
    # One entry for each length of vector.
    blocks = {r["size"]: -(-r["count"] // BLOCK_ROWS) for r in rows.groupBy("size").count().collect()}
    anchors = rows.where("asks").withColumn("tops", F.lit(None).cast("array<long>"))
    near = stored(_search(rows, anchors, blocks, _positives, positives).select(
        "anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    tops = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    far = _search(rows, anchors.drop("tops").join(tops, "id"), blocks, _negatives(low, high), negatives)
    return near.join(far.select("anchor", F.col("top").alias("positive_score"), "rank", F.col("id").alias("negative"),
                                F.col("score").alias("negative_score")), ["anchor", "positive_score"]).select(
        "anchor", "positive", "rank", "negative", "positive_score", "negative_score")
