"""Personal data in texts: patterns with checks, made consistent by a skip-chain random field."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = "spans array<struct<kind:string,start:int,end:int,base:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The possessive first part keeps long runs of digits from being tried at each digit.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What else may be personal data: a word with an @, or a number.  A part of a number has digits
#: and separators without spaces, between signs that are no letters or digits; JOINTS link parts.
WORD = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]+")
PART = re.compile(r"(?<![A-Za-z0-9])(?<![0-9][.-])\+?[0-9]++(?:[().-]{1,2}[0-9]++)*+(?![A-Za-z0-9])")
JOINTS = frozenset((" ", ") ", " (", ") ("))
#: Digits in the groups of a card number with spaces; fewest digits of a number that stands alone
#: and of one with its area code, and most of any number; fewest characters of a token.
CARD_GROUPS = ([4, 4, 4, 4], [4, 6, 5])
ALONE, WITH_AREA, LONGEST, LEAST = 7, 10, 19, 6

#: Potentials, in nats: a token passes or fails its kind's check by itself; equal or similar
#: tokens have the same label; neighbouring tokens have; most that a token's shape counts.
#: One pattern match that is equal or similar outweighs a failed check, the lowest shape and two
#: neighbours together, and so does a passed check, so that a label does not depend on how common
#: the shape is elsewhere.
PASSES, FAILS, EQUAL, SIMILAR, CHAIN, SHAPE = 4.0, -4.0, 10.0, 9.0, 0.3, 3.0
#: Characters between neighbours, and rounds of message passing.
CHAIN_GAP = 40
ROUNDS = 8


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text)) if text.isascii() else re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in found.split(".")))
    if kind == "card":
        return 12 <= len(found) - found.count(" ") - found.count("-") <= 19 and luhn(_digits(found))
    return kind == "email" or 9 <= len(_digits(found)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each begins where the signs before its @ do, or the last one ended."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            yield start, (last := m.end())
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every pattern match that passes its check, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for k, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if valid(KINDS[k], m[0])]
    return sorted(found)


def _numbers(text: str, parts: list[tuple[int, int]], known: set[str]) -> Iterator[tuple[int, int]]:
    """Numbers in a row of parts with single spaces between them.

    Parts that together spell a card number or (the end of) a ``known`` one are a number; before
    an end without its area code, the part in front is taken for one.  Of the other parts, each
    long one is a number by itself, and short ones beside each other make one.
    """
    digits = [_digits(text[a:b]) for a, b in parts]
    sizes = [*map(len, digits)]
    i, short = 0, None  # the next part, and the first of the short ones before it
    while i < len(parts):
        end, first = 0, i
        for n in (1, 3, 4):
            if (n == 1 or sizes[i:i + n] in CARD_GROUPS) and valid("card", "".join(digits[i:i + n])):
                end = i + n
        if known and not end:
            joined = ""
            for j in range(i, len(parts)):
                joined += digits[j]
                if len(joined) > LONGEST:
                    break
                if len(joined) >= ALONE and (joined in known or joined.lstrip("0") in known):
                    end, first = j + 1, i - (short is not None and len(joined) < WITH_AREA)
        if end or sizes[i] >= ALONE:
            if short is not None and short < first:
                yield parts[short][0], parts[first - 1][1]
            short, end = None, end or i + 1
            yield parts[first][0], parts[end - 1][1]
            i = end
        else:
            short = i if short is None else short
            i += 1
    if short is not None:
        yield parts[short][0], parts[-1][1]


def _tokens(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Words and numbers outside the base spans that may be personal data, without signs around them."""
    ends = np.maximum.accumulate([b for *_, b in base]).tolist() if base else []
    starts, out = [a for a, *_ in base], []

    def free(a: int, b: int) -> bool:
        before = bisect_left(starts, b)  # base spans that begin before b
        return not (before and ends[before - 1] > a)

    for m in WORD.finditer(text) if "@" in text else ():
        a, b = m.start(), m.start() + len(m[0].rstrip(".,;:!?)-"))
        a += len(m[0]) - len(m[0].lstrip("(<\"'"))
        if a < b and free(a, b):
            out.append((a, b))
    words, rows = out[:], []
    for m in PART.finditer(text):
        a, b = m.span()
        if free(a, b):
            if rows and text[rows[-1][-1][1]:a] in JOINTS:
                rows[-1].append((a, b))
            else:
                rows.append([(a, b)])
    if rows:
        sure = [_digits(text[a:b]) for a, k, b in base if KINDS[k] in ("card", "phone")]
        known = {x[i:] for x in sure for i in range(len(x) - ALONE + 1)}
        inside = [a for a, _ in words]
        for a, b in (x for row in rows for x in _numbers(text, row, known)):
            before = bisect_left(inside, b)
            if b - a >= LEAST and not (before and words[before - 1][1] > a):
                out.append((a, b))
    return out


def _shape(found: str) -> str:
    """Kind of spelling: an @, the number of digits (up to 20), and the separators."""
    return "@" if "@" in found else f"{min(20, len(_digits(found)))}{''.join(sorted(set(found) & set('+(). -')))}"


def _keys(found: str) -> tuple[str, str]:
    """Tokens with the first key in common are equal, with the second similar."""
    if "@" in found:
        return found.casefold(), found.casefold().partition("@")[0] + "@"
    if IP.fullmatch(found):  # without its dots it would equal other numbers
        return found, found
    return _digits(found), _digits(found)[-7:]


def _label(text: str, base: list, tokens: list, shapes: dict[str, list[float]]) -> list[tuple[int, int, int]]:
    """Labels of the tokens by loopy belief propagation; label 0 is no personal data.

    All tokens that share a key are tied to one hidden node with that key rather than to each
    other, so that the graph grows with the tokens and not with their pairs.  Where base spans
    have the key, the hidden node can only have their labels, however many tokens speak against it.
    """
    nodes = sorted([(a, b, k) for a, k, b in base] + [(a, b, -1) for a, b in tokens])
    own, groups, sure = np.zeros((len(nodes), 5)), {}, set()
    links = [(i, i + 1, CHAIN) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][1] <= CHAIN_GAP]
    for i, (a, b, k) in enumerate(nodes):
        found = text[a:b]
        if k >= 0:
            own[i] = -50.0
            own[i, k + 1] = 0.0
        else:
            own[i, 1:] = shapes.get(_shape(found), [-SHAPE] * 4)
            passes = [next(_emails(found), None) == (0, b - a), *(bool(p.fullmatch(found)) and valid(kind, found)
                      for kind, p in zip(KINDS[1:], (IP, CARD, PHONE)))]
            own[i, 1:] += np.where(passes, PASSES, FAILS)
        for key, weight in zip(_keys(found), (EQUAL, SIMILAR)):
            group = len(nodes) + groups.setdefault((weight, key), len(groups))
            if k >= 0:
                sure.add((group, k + 1))
            else:
                links.append((i, group, weight))
    own = np.concatenate([own, np.zeros((len(groups), 5))])
    own[[group for group, _ in sure]] = -50.0
    for place in sure:
        own[place] = 0.0
    a, b, weight = np.array([x[0] for x in links]), np.array([x[1] for x in links]), np.array([x[2] for x in links])
    source, target, weight = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([weight, weight])[:, None]
    back = np.roll(np.arange(len(source)), len(a))
    sent = np.zeros((len(source), 5))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        out = belief[source] - sent[back]
        out -= out.max(axis=1, keepdims=True)
        p = np.exp(out)
        sent = np.log(p.sum(axis=1, keepdims=True) + p * np.expm1(weight))
        sent -= sent.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, sent)
    labels = belief[:len(nodes)].argmax(axis=1)
    return [(a, int(label) - 1, b) for (a, b, k), label in zip(nodes, labels) if k < 0 and label]


def _split(text: str | None) -> tuple[list, list]:
    text = text or ""
    base = base_spans(text)
    return base, _tokens(text, base)


def fit_shapes(docs: DataFrame, text_col: str = "text") -> dict[str, list[float]]:
    """Potential of each kind for each shape of token: log odds, from the base spans of all rows.

    There are at most 21 x 64 shapes, so the counts are small whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                base, tokens = _split(text)
                seen.update((_shape(text[a:b]), k) for a, k, b in base)
                seen.update((_shape(text[a:b]), -1) for a, b in tokens)
        rows = [(shape, k, n) for (shape, k), n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["shape", "kind", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "shape string, kind int, n long")
    table: dict[str, np.ndarray] = {}
    for shape, kind, n in counts.groupBy("shape", "kind").agg(F.sum("n")).collect():
        table.setdefault(shape, np.zeros(5))[kind + 1] = n
    return {shape: np.clip(np.log((n[1:] + 0.5) / (n.sum() - n[1:] + 0.5)), -SHAPE, SHAPE).tolist()
            for shape, n in table.items()}


def find_personal(docs: DataFrame, shapes: dict[str, list[float]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: personal data in each text, by start and then kind.

    Spans count code points and have an exclusive end.  Those with ``base`` are pattern matches
    that pass their check; they always stay.  The others are words that the patterns miss but
    that are labelled in view of equal, similar and neighbouring ones in the same text.  Null
    and empty texts have no spans.  A column of the input called ``spans`` is replaced.
    """
    rest = [c for c in docs.columns if c != "spans"]
    place = rest.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            out = []
            for text in batch.column(place).to_pylist():
                base, tokens = _split(text)
                more = _label(text, base, tokens, shapes) if tokens else []
                out.append([{"kind": KINDS[k], "start": a, "end": b, "base": known} for a, k, b, known in
                            sorted([(*s, True) for s in base] + [(*s, False) for s in more])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], [*rest, "spans"])

    kept = docs.select(*(F.col(f"`{c}`") for c in rest))
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + T.StructType.fromDDL(SPANS).fields))


def redact(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span in the text by its kind in angle brackets, and drop ``spans``.

    Of overlapping spans the one that begins first gives the name; all of them go.
    """
    rest = [c for c in found.columns if c != "spans"]
    place = rest.index(text_col)

    def cover(text: str | None, spans: list[dict] | None) -> str | None:
        if not text or not spans:
            return text
        parts, end = [], 0
        for s in spans:
            if s["start"] >= end:
                parts += [text[end:s["start"]], f"<{s['kind']}>"]
            end = max(end, s["end"])
        return "".join([*parts, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            columns[place] = pa.array(map(cover, columns[place].to_pylist(), spans.to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays(columns, rest)

    ordered = found.select(*(F.col(f"`{c}`") for c in rest), "spans")
    return ordered.mapInArrow(run, T.StructType(ordered.schema.fields[:-1]))
