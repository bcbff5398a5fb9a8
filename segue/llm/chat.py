"""Conversations as training sequences: shared beginnings are merged into prefix trees."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's text is split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OPEN, CLOSE = "### ", "</turn>"
#: A sequence is closed before it gets longer than this, or names more conversations.
SEQUENCE_TOKENS = 8192
SEQUENCE_CONVERSATIONS = 1024
SEQUENCES = """tokens array<int>, positions array<int>,
    turns array<struct<parent:int,start:int,end:int,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>>>,
    conversations array<struct<conv_id:long,last_turn:int>>"""


def escape(text: str, more: str = "") -> str:
    """Put a backslash before each backslash and each control string of the template."""
    for control in ("\\", "###", CLOSE, *more):
        text = text.replace(control, "\\" + control)
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    out, start, colon = [], 0, None
    for m in re.finditer(r"\\.|: |</turn>\n", formatted, flags=re.S):
        if m[0] == ": " and colon is None:
            colon = m.start()
        elif m[0] == CLOSE + "\n":
            out.append((unescape(formatted[start + len(OPEN):colon]), unescape(formatted[colon + 2:m.start()])))
            start, colon = m.end(), None
    return out


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def vocabulary(path: str | None = None) -> bytes:
    """The rank file of the tokenizer, by default RANKS_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class _Sequence:
    """A prefix tree of turns whose tokens stand depth-first in one sequence."""

    def __init__(self, encode):
        self.encode, self.tokens, self.positions, self.turns, self.conversations = encode, [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the latest conversation, with their numbers

    def new_turns(self, turns: list[tuple[str, str]]) -> tuple[int, list[tuple[list, list, list]]]:
        """Number of turns shared with the latest conversation, and the tokens of the others."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        parts = [(self.encode(f"{OPEN}{escape(role, ':')}: "), self.encode(escape(text)), self.encode(CLOSE + "\n"))
                 for role, text in turns[shared:]]
        return shared, parts

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], shared: int, parts: list) -> None:
        del self.path[shared:]
        for turn, (head, body, tail) in zip(turns[shared:], parts):
            parent = self.path[-1][1] if self.path else -1
            before = self.turns[parent] if self.path else None
            attends = list(before["attends"]) if before else []
            if before:
                if attends and attends[-1]["end"] == before["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": before["end"]}
                else:
                    attends.append({"start": before["start"], "end": before["end"]})
            start, first = len(self.tokens), self.positions[before["end"] - 1] + 1 if before else 0
            self.tokens += head + body + tail
            self.positions += range(first, first + len(self.tokens) - start)
            learned = turn[0].lower() == "assistant"
            a = start + len(head)
            self.path.append((turn, len(self.turns)))
            self.turns.append({"parent": parent, "start": start, "end": len(self.tokens), "loss_start": a,
                               "loss_end": a + len(body) * learned, "attends": attends})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {name: getattr(self, name) for name in ("tokens", "positions", "turns", "conversations")}


def build_sequences(conversations: DataFrame, ranks: bytes, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack conversations (rows of conv_id, turn, role, text) into token sequences.

    Conversations are sorted by their turns, so that those with a common beginning are
    neighbours.  A sequence has each shared turn once, depth-first.  ``positions`` count from
    the beginning of a token's own conversation, and ``attends`` has the stretches of tokens of
    a turn's ancestors, the only others that it may attend to.  The loss covers the text of each
    assistant turn.  A sequence closes at ``sequence_tokens`` (a longer conversation fills one
    alone), so a beginning that very many conversations share comes up once in each sequence.

    Null roles and texts are empty.  Turns are in the order of ``turn``, nulls first, and equal
    ones by role and text; repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    keyed = grouped.select(F.transform("t", lambda x: F.xxhash64(x["role"], x["text"])).alias("key"), "conv_id", "t.role", "t.text")
    ordered = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(shared.value).encode_ordinary
        sequence = _Sequence(encode)
        for batch in batches:
            for row in range(batch.num_rows):
                conv_id, roles, texts = (batch.column(i)[row].as_py() for i in (1, 2, 3))
                turns = list(zip(roles, texts))
                known, parts = sequence.new_turns(turns)
                size = sum(len(x) for part in parts for x in part)
                if sequence.conversations and (len(sequence.tokens) + size > sequence_tokens
                                               or len(sequence.conversations) >= SEQUENCE_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([sequence.row()], _SCHEMA)
                    sequence = _Sequence(encode)
                    known, parts = sequence.new_turns(turns)
                sequence.add(conv_id, turns, known, parts)
        if sequence.conversations:
            yield pa.RecordBatch.from_pylist([sequence.row()], _SCHEMA)

    return ordered.mapInArrow(run, SEQUENCES)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SCHEMA = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([*((n, pa.int32()) for n in ("parent", "start", "end", "loss_start", "loss_end")), ("attends", pa.list_(_SPAN))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])


def read_conversations(sequences: DataFrame, ranks: bytes) -> DataFrame:
    """(conv_id, formatted, turns, loss_text): every conversation as its last turn sees it.

    ``formatted`` is decoded from the tokens that the last turn attends to and its own,
    ``turns`` is parsed from that, and ``loss_text`` is the unescaped text under the loss mask.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(shared.value).decode
        for batch in batches:
            for row in batch.to_pylist():
                tokens, turns, out, latest = row["tokens"], row["turns"], [], {}
                for conversation in row["conversations"]:
                    last = conversation["last_turn"]
                    if last not in latest:
                        own = turns[last]
                        seen = [t for a in (*own["attends"], own) for t in tokens[a["start"]:a["end"]]]
                        loss, node = [], last
                        while node >= 0:
                            loss.append(unescape(decode(tokens[turns[node]["loss_start"]:turns[node]["loss_end"]])))
                            node = turns[node]["parent"]
                        text = decode(seen)
                        latest = {last: {"formatted": text, "turns": [{"role": r, "text": t} for r, t in parse(text)],
                                         "loss_text": "".join(reversed(loss))}}
                    out.append({"conv_id": conversation["conv_id"]} | latest[last])
                    if len(out) >= 64:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.string())])
    return sequences.select("tokens", "turns", "conversations").mapInArrow(
        run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_text string")
