"""Repair of conversations: the cheapest edits that give turns in a proper order.

A proper conversation is empty, or has one system turn at most, at its start, and then pairs of a
user and an assistant turn.  Turns can be kept, given another role, deleted or inserted.

The search is a lightest derivation.  What may become of each row is an axiom with a cost.  A chain
of edited rows and the next row's axiom together derive a longer chain: its cost is their sum and
its audit, the letters of all edits in order, is one letter longer.  So no conclusion comes before
its premises in the order (cost, audit), and an agenda that takes the least item first has found the
best derivation of each item when it takes it.  It stops at the first proper conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: The role that follows the one with this initial; a conversation may also start with a system turn.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Rows that one agenda covers.  Longer conversations are repaired part by part, with the same result.
PART_ROWS = 256
PARTS_KEPT = 1 << 14
#: From any state, an inserted turn and a deleted one at most allow whatever another state allows, so
#: states that cost more than this above the cheapest one lead to no best result.
SLACK = INSERT_COST + DELETE_COST

Row = tuple[str, str | None]  # initial of the role, fault


def _axioms(rows: tuple[Row, ...]) -> Iterator[tuple]:
    """What may become of each row: (cost, audit so far, item)."""
    for i, (initial, fault) in enumerate(rows):
        yield DELETE_COST, "", ("row", i, DELETE, "")
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            yield extra, "", ("row", i, KEEP, initial)
            yield from ((extra + REROLE_COST, "", ("row", i, REROLE, role)) for role in "ua")


def _follows(state: str, initial: str) -> bool:
    return NEXT[state][0] == initial or (state, initial) == ("", "s")


@lru_cache(PARTS_KEPT)
def _derive(starts: tuple[tuple[str, int], ...], rows: tuple[Row, ...], last: bool) -> list[tuple[str, int, str, str]]:
    """(state, cost, start, audit) of the best edits of some rows, sorted by the whole audit.

    ``starts`` are the states before the rows with their costs, sorted by the audits up to there;
    their place in that order stands for the audit.  A state is the initial of the last role.  For the
    last rows there is one result, the proper conversation; else one for each state.
    """
    agenda = [(cost, chr(n), ("chain", 0, state, "")) for n, (state, cost) in enumerate(starts)]
    agenda += _axioms(rows)
    heapq.heapify(agenda)
    done, fates, chains, ends = set(), {}, {}, []
    while agenda:
        cost, audit, item = heapq.heappop(agenda)
        if item in done:
            continue
        done.add(item)
        kind, i, x, y = item
        if kind == "row":
            fates.setdefault(i, []).append((cost, x, y))
            pairs = [(chain, (cost, x, y)) for chain in chains.get(i, ())]
        else:
            if i == len(rows) and (x in ("", "a") if last else not y):
                ends.append((audit, x, cost))
                if last:
                    break
            # Inserted turns stand before a row or at the very end, so that each audit means one result.
            if i < len(rows) or last:
                heapq.heappush(agenda, (cost + INSERT_COST, audit + INSERT, ("chain", i, NEXT[x][0], INSERT)))
            chains.setdefault(i, []).append((cost, audit, x))
            pairs = [((cost, audit, x), fate) for fate in fates.get(i, ())]
        for (before, letters, state), (price, edit, initial) in pairs:
            if edit == DELETE:
                heapq.heappush(agenda, (before + price, letters + edit, ("chain", i + 1, state, "")))
            elif _follows(state, initial):
                heapq.heappush(agenda, (before + price, letters + edit, ("chain", i + 1, initial, "")))
    most = min(cost for _, _, cost in ends) + SLACK
    return [(state, cost, starts[ord(audit[0])][0], audit[1:]) for audit, state, cost in sorted(ends) if cost <= most]


def _apply(rows: list[dict], state: str, audit: str) -> Iterator[dict]:
    """The edits of some rows, one dictionary each, inserted turns included."""
    left = iter(rows)
    for edit in audit:
        row = {"turn": None, "fault": None, "illegal": False, "text": ""} if edit == INSERT else next(left)
        extra = TRUNCATED_COST if row["fault"] == "truncated" else 0
        if edit == DELETE:
            yield row | {"edit": edit, "cost": DELETE_COST}
        elif edit == KEEP:
            state = row["role"][:1]
            yield row | {"edit": edit, "cost": extra}
        else:
            role = NEXT[state]
            state = role[0]
            yield row | {"edit": edit, "role": role, "cost": extra + (INSERT_COST if edit == INSERT else REROLE_COST)}


def _edits(rows: Iterator[dict]) -> Iterator[dict]:
    """All edits of one conversation, given out as soon as no later row can change them."""
    starts, parts, buffer, before = (("", 0),), [], [], None

    def close(last: bool) -> None:
        nonlocal starts, buffer
        facts = tuple((r["role"][:1], r["fault"]) for r in buffer)
        least = min(cost for _, cost in starts)
        found = _derive(tuple((s, c - least) for s, c in starts), facts, last)
        parts.append((buffer, {state: (start, audit) for state, _, start, audit in found}))
        starts, buffer = tuple((state, cost) for state, cost, _, _ in found), []

    def settled(states: set[str]) -> Iterator[dict]:
        """Walk back from the last states; parts before the one where all paths meet are settled."""
        cut, meet = 0, None
        for n in range(len(parts) - 1, -1, -1):
            if len(states) == 1:
                cut, meet = n + 1, next(iter(states))
                break
            states = {parts[n][1][s][0] for s in states}
        path = []
        for part, ways in reversed(parts[:cut]):
            start, audit = ways[meet]
            path.append((part, start, audit))
            meet = start
        del parts[:cut]
        for part, start, audit in reversed(path):
            yield from _apply(part, start, audit)

    for row in rows:
        if len(buffer) == PART_ROWS:
            close(last=False)
            yield from settled({state for state, _ in starts})
        pair = before + row["role"][:1] if before is not None else None
        before = row["role"][:1]
        buffer.append(row | {"illegal": pair is not None and pair not in ("su", "ua", "au")})
    close(last=True)
    yield from settled({starts[0][0]})


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda r: r["conv_id"])


def _record_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


def repair(conversations: DataFrame) -> DataFrame:
    """The edits of every conversation: (conv_id, step, edit, cost, fault, illegal, turn, role, text).

    Each row of the input has one edit, K (kept), R (other role) or D (deleted); I stands for an
    inserted turn with an empty text.  Rows with another edit than D are, by ``step``, the repaired
    conversation.  The fault is blank, duplicate (same role and text as an earlier row; deleted like
    blank ones) or truncated (no full stop, question or exclamation mark at the end).  ``illegal``
    marks a row whose role may not follow that of the row before.

    Rows are taken by turn, null turns first, then by role and text.  Null roles and texts are empty,
    rows with a null conv_id form one conversation, and extra columns are not read.  Spark sorts the
    rows; a task holds those whose edits later rows can still change, usually some hundred.
    """
    kind = conversations.schema["conv_id"].dataType
    text = F.rtrim("text", F.lit(SPACES))
    copy = F.expr("row_number() over (partition by conv_id, role, text order by turn)")
    fault = (F.when(text == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = (conversations.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
            .repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                        ("fault", pa.string()), ("illegal", pa.bool_()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (edit | {"conv_id": key, "step": n} for key, talk in _by_conversation(batches) for n, edit in enumerate(_edits(talk)))
        yield from _record_batches(edits, schema)

    return rows.mapInArrow(run, f"conv_id {kind.simpleString()}, step long, edit string, cost long, fault string, "
                                "illegal boolean, turn long, role string, text string")


def summarise(edits: DataFrame) -> DataFrame:
    """One row for each conversation: counts of faults, whole cost, audit and digest of the result.

    ``gaps`` are the whole numbers between the smallest and largest turn that no row has.  The digest
    is the SHA-256 of the repaired turns as ``role:text``, joined by newlines; rows pass one by one.
    """
    kind = edits.schema["conv_id"].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((c, pa.int64()) for c in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summary(key: object, talk: Iterator[dict]) -> dict:
        found, audit, digest = dict.fromkeys(counts, 0), [], hashlib.sha256()
        high, joint = None, ""
        for row in talk:
            audit.append(row["edit"])
            found["cost"] += row["cost"]
            found["illegal"] += row["illegal"]
            if row["fault"]:
                found[row["fault"]] += 1
            if row["turn"] is not None:
                if high is not None:
                    found["gaps"] += max(0, row["turn"] - high - 1)  # turns ascend
                high = row["turn"]
            if row["edit"] != DELETE:
                digest.update(f"{joint}{row['role']}:{row['text']}".encode())
                joint = "\n"
        return found | {"conv_id": key, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _record_batches((summary(*talk) for talk in _by_conversation(batches)), schema)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(run, f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
