"""Sampled SentencePiece encodings: distinct segmentations without replacement, and decoding.

The segmentations of a text are the paths through a lattice whose edges are vocabulary
pieces.  Gumbel noise on the path probabilities turns drawing k of them without replacement
into finding the k largest perturbed values.  An A* search does that: a node of the search is
a set of paths with a common beginning, its priority the largest perturbed value in the set,
drawn directly from the set's total probability.  Each time the best node is opened, one path
comes out and the rest of the node splits into nodes with smaller values.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Letters and other signs with all spaces before them, and line ends.  The lattices of such parts
#: are independent, as pieces have spaces only in front or alone and don't mix letters with signs.
WORDS = re.compile(r" *+[^\W\d_]+| *+(?:[^\w \n]|[\d_])+| ++|\n")
#: Words and lattice edges that a task keeps, and characters that it encodes at once.
KEPT_WORDS = 60_000
KEPT_EDGES = 1 << 21
CHUNK_CHARS = 1 << 17
#: Words from this length on are cut into parts where no piece crosses.
LONG_WORD = 48
#: Positions at which a path's alternatives are told apart at once.
AHEAD = 32
#: Pieces are looked up by a hash of their signs in a table of 2 ** TABLE_BITS slots.
HASH_BASE = 0x9E3779B97F4A7C15
TABLE_BITS = 20
EDGE_FIELDS = {"first": np.int32, "end": np.int32, "piece": np.int32,
               "log_p": np.float32, "log_rest": np.float32, "upto": np.float32}
SAMPLES = "samples array<struct<ids:array<int>,log_prob:double,perturbed:double,inclusion:double>>"


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default MODEL_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit states; equal states give equal numbers on any machine."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _uniform(state: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the state and the step only."""
    mixed = _mix(state + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    return ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _signs(words: str) -> str:
    """Words as pieces spell them: with their sign for a space.  That sign in a text is spelt in bytes."""
    return words.replace(SPACE, "\0").replace(" ", SPACE)


class Lattices:
    """Lattices of words, as arrays over their edges.

    A node is named by its first edge.  For each edge: the node it leaves (``first``) and
    reaches (``end``, -1 at the word's end), its piece, the logarithm of its probability at
    its node (``log_p``), of that of the node's other edges (``log_rest``), and the sum of the
    probabilities of the node's edges so far (``upto``).
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size, self.decode = sp.get_piece_size(), sp.decode
        scores = np.array([sp.get_score(i) for i in range(self.size)])
        usable = [i for i in range(self.size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        if np.all(scores == np.round(scores)):
            # A merge-based vocabulary has ranks, not probabilities: take them to follow Zipf's law.
            scores = -np.log(1 - scores) - np.log(np.log(self.size) + 1)
        self.scores = scores
        self.rare = float(scores[[i for i in usable if scores[i] > -1e6]].min())
        self.bytes = sp.piece_to_id("<0x00>")
        #: What each piece stands for; None where it takes others to tell, as for parts of a character.
        self.spelt = [None] * self.size
        for i in usable:
            self.spelt[i] = sp.id_to_piece(i).replace(SPACE, " ")
        self.spelt[self.bytes:self.bytes + 128] = map(chr, range(128))
        # Each beginning of a piece, by its hash, with the piece's id if it is a whole one, else -1.
        begins: dict[int, int] = {}
        for i in usable:
            code = 0
            for sign in sp.id_to_piece(i):
                code = (code * HASH_BASE + ord(sign) + 1) % 2 ** 64
                begins.setdefault(code, -1)
            begins[code] = i
        self.codes, self.found = np.zeros(1 << TABLE_BITS, np.uint64), np.full(1 << TABLE_BITS, -1, np.int32)
        for code, i in begins.items():
            slot = code * HASH_BASE % 2 ** 64 >> 64 - TABLE_BITS
            while self.codes[slot]:
                slot = (slot + 1) % (1 << TABLE_BITS)
            self.codes[slot], self.found[slot] = code, i
        self.piece = np.empty(0)
        self.clear()

    def read(self, ids: list[int]) -> str:
        """The text that the pieces of a path stand for, as the model decodes it."""
        try:
            return "".join(map(self.spelt.__getitem__, ids))[1:]  # the first space is the model's own
        except TypeError:  # characters in several bytes
            return self.decode(ids)

    def clear(self) -> None:
        """Forget all words; the space for edges is used again unless a very long text has stretched it."""
        self.nodes: dict[str, int] = {}
        self.edges = 0
        if not 0 < len(self.piece) <= KEPT_EDGES:
            for name, kind in EDGE_FIELDS.items():
                setattr(self, name, np.empty(1 << 16, kind))

    def _matches(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in the text, as start, length and id: walk on from all starts at once."""
        start, code, size, out = np.arange(len(signs)), np.zeros(len(signs), np.uint64), 0, []
        while len(start):
            code = code * np.uint64(HASH_BASE) + signs[start + size] + np.uint64(1)
            size += 1
            slot = (code * np.uint64(HASH_BASE) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            held = self.codes[slot]
            while (other := (held != code) & (held > 0)).any():
                slot[other] = (slot[other] + 1) % (1 << TABLE_BITS)
                held = self.codes[slot]
            known = held == code
            start, code, piece = start[known], code[known], self.found[slot[known]]
            whole = piece >= 0
            out.append((start[whole], np.full(whole.sum(), size), piece[whole]))
            inside = start + size < len(signs)
            start, code = start[inside], code[inside]
        return tuple(np.concatenate(x) for x in zip(*out))

    def parts(self, word: str) -> list[str]:
        """A word, cut wherever no piece crosses.

        All paths pass such a place, so the parts' lattices are independent and together give
        each segmentation of the word the same probability as one lattice for all of it.
        """
        start, size, _ = self._matches(np.frombuffer(_signs(word).encode("utf-32-le"), np.uint32).astype(np.uint64))
        crossing = np.bincount(start + 1, minlength=len(word) + 2) - np.bincount(start + size, minlength=len(word) + 2)
        cuts = np.flatnonzero(np.cumsum(crossing)[:len(word) + 1] == 0).tolist()
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def starts(self, words: list[str]) -> np.ndarray:
        """The first node of each word's lattice."""
        new = [w for w in dict.fromkeys(words) if w not in self.nodes]
        if len(self.nodes) + len(new) > KEPT_WORDS or new and self.edges > KEPT_EDGES:
            self.clear()
            new = list(dict.fromkeys(words))
        if new:
            self._add(new)
        return np.fromiter(map(self.nodes.__getitem__, words), np.int64, len(words))

    def _add(self, words: list[str]) -> None:
        # "\n" parts the words; no piece has one, so none is found across words.
        text = _signs("\n".join(words)) + "\n"
        spelt = "\n".join(words) + "\n"
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        left = np.repeat(ends, lengths + 1) - np.arange(len(text))  # characters up to the word's end
        start, size, piece = self._matches(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64))
        single = left > 0
        single[start[size == 1]] = False
        alone = np.flatnonzero(single)  # characters without a piece are spelt in bytes
        codes = np.frombuffer(spelt.encode("utf-32-le"), np.uint32)[alone].astype(np.int64)
        width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        start, size = np.concatenate([start, alone]), np.concatenate([size, np.ones(len(alone), np.int64)])
        piece = np.concatenate([piece, np.where(codes < 128, self.bytes + codes, self.size + codes)])
        score = np.concatenate([self.scores[piece[:len(piece) - len(alone)]], self.rare * width])
        order = np.argsort(start, kind="stable")
        level = left[start[order]]
        if len(level) and level.max() < 1 << 16:
            level = level.astype(np.uint16)  # sorted much faster
        order = order[np.argsort(level, kind="stable")]  # nodes near the words' ends first
        start, size, piece, score = start[order], size[order], piece[order], score[order]
        opens = np.flatnonzero(np.diff(start, prepend=-1))
        node = np.full(len(text), -1, np.int64)
        node[start[opens]] = opens
        total = np.zeros(len(text))  # logarithm of the summed weight of all paths to the word's end
        levels = np.flatnonzero(np.diff(left[start], prepend=0))
        at = np.searchsorted(opens, levels)
        for lo, hi, a, b in zip(levels, [*levels[1:], len(start)], at, [*at[1:], len(opens)]):
            value, cuts = score[lo:hi] + total[start[lo:hi] + size[lo:hi]], opens[a:b] - lo
            top = np.maximum.reduceat(value, cuts)
            rest = np.exp(value - np.repeat(top, np.diff(cuts, append=hi - lo)))
            total[start[opens[a:b]]] = top + np.log(np.add.reduceat(rest, cuts))
        log_p = np.minimum(score + total[start + size] - total[start], 0.0)
        counts = np.diff(opens, append=len(start))
        upto = np.cumsum(np.exp(log_p))
        upto -= np.repeat(np.concatenate([[0.0], upto])[opens], counts)
        upto[opens + counts - 1] = 2.0
        only = np.repeat(counts == 1, counts)
        with np.errstate(divide="ignore"):
            log_rest = np.where(only, -np.inf, np.log(np.maximum(-np.expm1(log_p), 1e-300)))
        base = self.edges
        self.edges += len(start)
        if self.edges > len(self.piece):
            for name in EDGE_FIELDS:
                setattr(self, name, np.resize(getattr(self, name), max(self.edges, len(self.piece) * 5 // 4)))
        log_p[only] = 0.0
        end = node[start + size]
        for name, more in (("first", np.repeat(opens, counts) + base), ("end", np.where(end < 0, -1, end + base)),
                           ("piece", piece), ("log_p", log_p), ("log_rest", log_rest), ("upto", upto)):
            getattr(self, name)[base:self.edges] = more
        self.nodes.update(zip(words, (node[ends - lengths] + base).tolist()))

    def draw(self, starts: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One path for each word, drawn by its probability: edges, and where each word begins."""
        steps, word, node = [], np.arange(len(starts)), starts
        counts = np.zeros(len(starts) + 1, np.int64)
        while len(word):
            u, edge = _uniform(state[word], len(steps)).astype(np.float32), node
            while (later := self.upto[edge] < u).any():
                edge = edge + later
            steps.append((word, edge))
            counts[word + 1] += 1
            node = self.end[edge]
            on = node >= 0
            word, node = word[on], node[on]
        begins = np.cumsum(counts)
        edges = np.empty(begins[-1], np.int64)
        for step, (word, edge) in enumerate(steps):
            edges[begins[word] + step] = edge
        return edges, begins

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path, with characters that have no piece spelt in bytes."""
        ids = self.piece[edges]
        if len(ids) and ids.max() >= self.size:
            ids = np.fromiter((x for i in ids.tolist() for x in (
                (i,) if i < self.size else (self.bytes + b for b in chr(i - self.size).encode("utf-8")))), np.int64)
        return ids.astype(np.int32)


def _below(log_mass: np.ndarray | float, top: float, u: np.ndarray | float) -> np.ndarray:
    """Largest perturbed value of path sets with these total probabilities, given a bound on it."""
    with np.errstate(divide="ignore", over="ignore"):
        return log_mass - np.log(np.exp(log_mass - top) - np.log(u))


def _search(lat: Lattices, layers: list, words: slice, seed: int, k: int) -> list[tuple]:
    """The k segmentations of one text with the largest perturbed values: (edges, log_prob, value).

    ``layers`` holds k independently drawn paths for every word; the search takes the part of
    a new path after the word in which it leaves an earlier one from the next layer.  The last
    item returned is only the largest value left, or minus infinity if no path is left.
    """
    state = np.array([seed], np.uint64)
    found, heap = [], []

    def put(edges: np.ndarray, value: float) -> None:
        found.append((edges, float(lat.log_p[edges].sum(dtype=np.float64)), value))

    def split(number: int, at: int, log_start: float, top: float, u: np.ndarray, reached: bool) -> None:
        """Queue the paths that leave a found path at position ``at`` or later.

        ``top`` bounds their values, or is ``reached`` by one of them.  They fall into one set for
        each of the next positions and one for all others, which is split only if it comes up.
        """
        edges, total, _ = found[number]
        part = edges[at:at + AHEAD]
        before = log_start + np.concatenate([[0.0], np.cumsum(lat.log_p[part], dtype=np.float64)])
        mass = before[:-1] + lat.log_rest[part]
        if at + len(part) < len(edges):
            others = np.log(max(-np.expm1(min(total - before[-1], 0.0)), 1e-300))
            mass = np.append(mass, before[-1] + others)
        if not len(mass) or (high := mass.max()) == -np.inf:
            return
        values = _below(mass, top, u[:len(mass)])
        if reached:
            share = np.cumsum(np.exp(mass - high))
            values[min(np.searchsorted(share, u[-1] * share[-1]), len(mass) - 1)] = top
        for i in np.argsort(-values)[:k + 1].tolist():
            if mass[i] > -np.inf:
                taken = (int(part[i]),) if i < len(part) else None
                heapq.heappush(heap, (-float(values[i]), number, at + i, float(before[i]), taken))

    def numbers() -> np.ndarray:
        """Random numbers for the next step; no two steps of a search share any."""
        steps[0] += 1
        return _uniform(state + ahead, 2 * steps[0])

    steps, ahead = [0], np.arange(AHEAD + 3, dtype=np.uint64)
    top = float(-np.log(-np.log(_uniform(state, 1)[0])))
    edges, begins = layers[0]
    put(edges[begins[words.start]:begins[words.stop]], top)
    split(0, 0, 0.0, top, numbers(), False)
    while heap and len(found) < k:
        value, number, at, log_start, taken = heapq.heappop(heap)
        old, u = found[number][0], numbers()
        if taken is None:
            split(number, at, log_start, -value, u, True)
            continue
        node = int(lat.first[old[at]])
        last = node
        while lat.upto[last] < 2:
            last += 1
        others = [e for e in range(node, last + 1) if e not in taken]
        p = np.exp(lat.log_p[others], dtype=np.float64)
        edge = others[min(int(np.searchsorted(np.cumsum(p), u[0] * p.sum())), len(others) - 1)]
        rest = float(p.sum() - np.exp(lat.log_p[edge]))
        if len(others) > 1:
            mass = log_start + np.log(max(rest, 1e-300))
            again = float(_below(mass, -value, u[1]))
            heapq.heappush(heap, (-again, number, at, log_start, (*taken, edge)))
        path = [edge]
        while (node := int(lat.end[path[-1]])) >= 0:
            if len(path) % AHEAD == 1:
                more = numbers()
            while lat.upto[node] < more[len(path) % AHEAD]:
                node += 1
            path.append(node)
        # The word that holds position ``at`` ends where the old path's word ends.
        word_end = at + 1
        while lat.end[old[word_end - 1]] >= 0:
            word_end += 1
        passed = int(np.count_nonzero(lat.end[old[:word_end]] < 0))
        edges, begins = layers[len(found)]
        tail = edges[begins[words.start + passed]:begins[words.stop]]
        put(np.concatenate([old[:at], path, tail]), -value)
        split(len(found) - 1, at + 1, log_start + float(lat.log_p[edge]), -value, numbers(), False)
    return [*found, -heap[0][0] if heap else -np.inf]


def segmentations(lat: Lattices, texts: list[str | None], seeds: list[int], k: int) -> list[list[dict]]:
    """Up to k distinct segmentations of each text; a text's result depends on it and its seed only."""
    words, cuts = [], [0]
    for text in texts:
        # The model puts a space before the text, which decoding takes away again.
        found = WORDS.findall(f" {text}") if text else []
        if max(map(len, found), default=0) >= LONG_WORD:
            found = [part for word in found for part in ([word] if len(word) < LONG_WORD else lat.parts(word))]
        words += found
        cuts.append(len(words))
    counts = np.diff(cuts)
    place = (np.arange(len(words)) - np.repeat(cuts[:-1], counts)).astype(np.uint64)
    state = np.repeat(np.array(seeds, np.uint64), counts) ^ _mix(place + np.uint64(1))
    starts = lat.starts(words)
    layers = [lat.draw(starts, _mix(state + np.uint64(i))) for i in range(k)]
    out = []
    for a, b, seed in zip(cuts, cuts[1:], seeds):
        *paths, left = _search(lat, layers, slice(a, b), seed, k)
        out.append([{"ids": lat.ids(edges), "log_prob": log_p, "perturbed": value,
                     "inclusion": float(-np.expm1(-np.exp(min(log_p - left, 700.0))))} for edges, log_p, value in paths])
    return out


@lru_cache(maxsize=1)
def lattices(model: bytes) -> Lattices:
    """The lattices of this process: words met in one task are known in the next."""
    return Lattices(model)


def _row_seed(key: object, seed: int) -> int:
    return xxhash.xxh64_intdigest(repr(key), seed)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about CHUNK_CHARS bytes of text each."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        size += length or 0
        if size >= CHUNK_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _arrow(found: list[list[dict]]) -> pa.Array:
    flat = [x for row in found for x in row]
    ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x["ids"]) for x in flat)]), pa.int32()),
                                   pa.array(np.concatenate([np.empty(0, np.int32), *(x["ids"] for x in flat)])))
    names = ["log_prob", "perturbed", "inclusion"]
    rows = pa.StructArray.from_arrays([ids, *(pa.array([x[n] for x in flat], pa.float64()) for n in names)], ["ids", *names])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)


def sample_encodings(docs: DataFrame, k: int, model: bytes, seed: int = 0, id_col: str = "doc_id",
                     text_col: str = "text", read_back: bool = False) -> DataFrame:
    """``docs`` with ``samples``: k distinct encodings of each text, by falling perturbed value.

    Each has its piece ids, its log-probability, its perturbed value, and its inclusion score:
    the probability of being among the samples given the largest value left out, by which
    estimates from the samples are weighted.  A text with fewer segmentations has all of them,
    with score 1; a null or empty text has one without pieces.  Randomness comes from the seed
    and the row's id: repeated rows get equal samples, wherever they are computed.  A column
    of the input that is called ``samples`` is replaced.

    With ``read_back`` the samples are decoded where they are made, and a column ``round_trip``
    tells whether each of them gives the text (a null text counts as empty).
    """
    made = ["samples", "round_trip"] if read_back else ["samples"]
    rest = [c for c in docs.columns if c not in made]
    key, text = rest.index(id_col), rest.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lat = lattices(shared.value)
        for batch in batches:
            for a, b in _chunks(batch.column(text)):
                part = batch.slice(a, b - a)
                seeds = [_row_seed(x, seed) for x in part.column(key).to_pylist()]
                texts = part.column(text).to_pylist()
                found = segmentations(lat, texts, seeds, k)
                more = [_arrow(found)]
                if read_back:
                    more.append(pa.array([all(lat.read(x["ids"].tolist()) == (t or "") for x in row)
                                          for t, row in zip(texts, found)], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns, *more], [*rest, *made])

    kept = docs.select(*(F.col(f"`{c}`") for c in rest))
    added = T.StructType.fromDDL(SAMPLES + ", round_trip boolean" * read_back)
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + added.fields))


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that the piece ids in ``ids_col`` stand for; null ids give null."""
    rest = [c for c in encoded.columns if c != text_col]
    place = rest.index(ids_col)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = [None if x is None else sp.decode(x) for x in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*rest, text_col])

    kept = encoded.select(*(F.col(f"`{c}`") for c in rest))
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text_col, T.StringType())]))
