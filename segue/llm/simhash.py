"""Near-duplicate documents by SimHash: every pair of close fingerprints, found in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.components import connected_components
from segue.llm.tables import stored

#: A fingerprint's population is counted in this many equal parts of its 64 bits.
PARTS = 4
PART_BITS = 64 // PARTS
#: Most fingerprints that a tile holds on average; a larger cell is split into more tiles.
TILE_ROWS = 4096
#: Shingles whose bits are unpacked at once.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased; words are runs without ASCII white space.  Each shingle, repeats
    included, has one vote per bit of its XXH64 (seed 42), and a bit is set if over half of
    the votes are for it.  A text with fewer words is one shingle; no word gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[start:start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fp) of every row; a null text has no words and so the fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return ids.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def _part_counts(fp: str) -> list:
    mask = (1 << PART_BITS) - 1
    return [F.expr(f"bit_count(shiftrightunsigned({fp}, {PART_BITS * i}) & {mask}L)") for i in range(PARTS)]


def _cell(counts: Column) -> Column:
    """One number for the counts of all parts."""
    return sum((counts[i] * (PART_BITS + 1) ** i for i in range(PARTS)), F.lit(0))


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of part counts within the radius; of each one and its opposite, one."""
    span = range(-radius, radius + 1)
    return [d for d in product(span, repeat=PARTS) if sum(map(abs, d)) <= radius and d > (0,) * PARTS]


def _tiles(nodes: DataFrame, radius: int) -> DataFrame:
    """Deal the distinct fingerprints to tiles: (tile, visitor, fp).

    A cell has the fingerprints with the same population count in each part.  Two
    fingerprints differ in at least as many bits as their counts differ in all, so only
    cells whose counts differ by no more than the radius are compared; all other tile
    pairs are skipped.  Each tile gets its own rows (visitor 0) and then those to be
    compared with them (visitor 1).
    """
    counted = nodes.select("fp", F.array(*_part_counts("fp")).alias("c"))
    # One row per cell: at most (PART_BITS + 1) ** PARTS = 83,521 rows, so it can be broadcast.
    sizes = stored(counted.groupBy(_cell(F.col("c")).alias("cell")).count().select(
        "cell", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles")), "cells")
    part = F.expr("cast(pmod(xxhash64(fp), tiles) as int)")
    own = (counted.select("fp", "c", _cell(F.col("c")).alias("cell"))
           .join(F.broadcast(sizes), "cell").select("fp", "c", "cell", "tiles", part.alias("part")))
    home = own.select("cell", "part", F.lit(0).alias("visitor"), "fp")
    later = own.where("part + 1 < tiles").select(
        "cell", F.explode(F.expr("sequence(part + 1, tiles - 1)")).alias("part"), F.lit(1).alias("visitor"), "fp")
    steps = F.array(*(F.array(*map(F.lit, d)) for d in _steps(radius)))
    moved = counted.select("fp", "c", F.explode(steps).alias("d"))
    inside = [(F.col("c")[i] + F.col("d")[i]).between(0, PART_BITS) for i in range(PARTS)]
    for test in inside:
        moved = moved.where(test)
    near = (moved.select("fp", (_cell(F.col("c")) + _cell(F.col("d"))).alias("cell"))
            .join(F.broadcast(sizes), "cell")
            .select("cell", F.explode(F.expr("sequence(0, tiles - 1)")).alias("part"), F.lit(1).alias("visitor"), "fp"))
    return home.union(later).union(near)


class _Tile:
    """The own fingerprints of a tile, linked among themselves before the first visitor."""

    def __init__(self, radius: int):
        self.radius, self.parts, self.rows, self.root = radius, [], None, None

    def close(self) -> list[np.ndarray]:
        """Link own rows: one edge from each row to the root of its group."""
        self.rows = np.concatenate(self.parts) if self.parts else np.empty(0, np.int64)
        self.root = np.full(len(self.rows), -1)
        left = np.arange(len(self.rows))
        while left.size:
            start, left = left[0], left[1:]
            self.root[start], todo = start, [start]
            while todo and left.size:
                near = np.bitwise_count(self.rows[left] ^ self.rows[todo.pop()]) <= self.radius
                if near.any():
                    todo.extend(left[near])
                    self.root[left[near]], left = start, left[~near]
        other = np.flatnonzero(self.root != np.arange(len(self.rows)))
        return [np.stack([self.rows[other], self.rows[self.root[other]]])] if other.size else []

    def visit(self, fps: np.ndarray) -> list[np.ndarray]:
        """Link visitors: one edge to each group of own rows in which one is near."""
        found = []
        block = max(1, (1 << 20) // max(1, len(self.rows)))
        for start in range(0, len(fps) if len(self.rows) else 0, block):
            some = fps[start:start + block]
            who, own = np.nonzero(np.bitwise_count(some[:, None] ^ self.rows[None, :]) <= self.radius)
            if who.size:
                pairs = np.unique(np.stack([who, self.root[own]]), axis=1)
                found.append(np.stack([some[pairs[0]], self.rows[pairs[1]]]))
        return found


def _compare(radius: int):
    """Walk through tiles, sorted by tile and visitor, and give edges between fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, tile = None, None
        for batch in batches:
            cell, part, visitor, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0) | (np.diff(visitor) != 0)) + 1
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(fp)]):
                if start == end:
                    continue
                if key != (cell[start], part[start]):
                    if tile and tile.rows is None:
                        found += tile.close()
                    key, tile = (cell[start], part[start]), _Tile(radius)
                if not visitor[start]:
                    tile.parts.append(fp[start:end])
                else:
                    if tile.rows is None:
                        found += tile.close()
                    found += tile.visit(fp[start:end])
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if tile and tile.rows is None and (found := tile.close()):
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between fingerprints that differ in at most ``radius`` bits.

    Not all pairs: enough of them that two fingerprints are connected exactly if a chain of
    close pairs leads from one to the other.
    """
    tiles = _tiles(nodes, radius).repartition("cell", "part").sortWithinPartitions("cell", "part", "visitor")
    return tiles.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fp, component) of every row: documents linked by chains of close fingerprints.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component`` is the smallest id that a document reaches, itself included.  Texts that
    are null, empty or blank share the fingerprint 0 and are linked like any other.  Copies
    meet in one row per fingerprint before any comparison.  Repeated rows stay repeated; a
    null id never names a component, so a component with only null ids has a null one.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "fingerprint-groups")
    labels = connected_components(links(nodes, radius))
    grouped = nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
    alone = grouped.where("component is null").select("fp", F.col("first").alias("component"))
    linked = grouped.where("component is not null")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    named = linked.join(smallest, "component").select("fp", F.col("smallest").alias("component"))
    return prints.join(named.union(alone), "fp").select("id", "fp", "component")
