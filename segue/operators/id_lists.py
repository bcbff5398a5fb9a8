"""Lists of ids, one for each playlist, put together and read in numpy arrays inside tasks.

An id takes a few bytes there, where Spark's collecting aggregates keep a buffer for each playlist,
before and after the shuffle, and sort the buffers on disk once they are many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Playlists in an Arrow batch that is handed back to Spark.
LISTS_IN_BATCH = 10_000


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column on end, and the length of each list."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def keys(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One number for a place (from 0) and an id, in order of both."""
    return (owner.astype(np.int64) << 32) | value


def id_lists(pairs: DataFrame, distinct: bool = False) -> DataFrame:
    """(pid, ids): the ids of each pid in ascending order, from the two columns of ``pairs``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        pids, owner = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        held = keys(owner, np.concatenate([i for _, i in parts]))
        del parts, owner
        held.sort()
        if distinct:
            held = held[np.concatenate([[True], held[1:] != held[:-1]])]
        ends = np.searchsorted(held, np.arange(len(pids) + 1) << 32)
        for a in range(0, len(pids), LISTS_IN_BATCH):
            some = ends[a:a + LISTS_IN_BATCH + 1]
            ids = pa.array((held[some[0]:some[-1]] & 0xFFFFFFFF).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(pids[a:a + LISTS_IN_BATCH]), pa.ListArray.from_arrays((some - some[0]).astype(np.int32), ids)],
                                             ["pid", "ids"])

    pid, value = pairs.columns
    rows = pairs.select(F.col(pid).cast("long").alias("pid"), F.col(value).cast("int").alias("id"))
    return rows.repartition("pid").mapInArrow(gather, "pid long, ids array<int>")


def by_playlist(work: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """Apply ``work`` to batches of whole playlists; the first column is the pid, and rows are in its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            pids = batch.column(0).to_numpy()
            whole = int(np.searchsorted(pids, pids[-1]))  # the last playlist may go on in the next batch
            if whole:
                yield work(batch.slice(0, whole))
            rest = batch.slice(whole)
        if rest is not None:
            yield work(rest)

    return run
