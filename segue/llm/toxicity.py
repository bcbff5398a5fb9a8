"""Toxicity of documents and their sentences, learned from document labels alone."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segue.llm.tables import stored

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Most labelled documents that the model is fitted on.
SAMPLE_DOCS = 12_000
#: A feature has to occur in this many documents of the sample.
LEAST_DOCS = 3
#: Lengths of the word beginnings that are features besides the whole words.
BEGINNINGS = (4, 5, 6, 7)
EPOCHS = 300
PENALTY = 2e-4


def features(word: str) -> list[str]:
    """A lower-cased word and its beginnings (marked by a dash)."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class SentenceModel:
    """Weights of features; a sentence is toxic with the logistic of their sum plus the bias."""

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights
        self.words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"bias": self.bias, "weights": self.weights, "words": {}}

    def _weight(self, word: str) -> float:
        if (known := self.words.get(word)) is None:
            if len(self.words) > 500_000:
                self.words.clear()
            get = self.weights.get
            known = self.words[word] = sum(get(f, 0.0) for f in features(word))
        return known

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, score) of each sentence with a word."""
        out, start = [], 0
        for m in [*SENTENCE_END.finditer(text), None]:
            end = m.end() if m else len(text)
            if words := WORD.findall(text[start:end].lower()):
                total = self.bias + sum(map(self._weight, words))
                out.append((start, end, float(1 / (1 + np.exp(-np.clip(total, -50, 50))))))
            start = end
        return out

    def score(self, text: str | None) -> float:
        """Noisy-or: the document is toxic if at least one of its sentences is."""
        known, total = self._weight, 0.0
        for part in SENTENCE_END.split((text or "").lower()):
            if words := WORD.findall(part):
                z = self.bias + sum(map(known, words))
                total += max(z, 0.0) + math.log1p(math.exp(-abs(z)))
        return float(-np.expm1(-total))


def _bags(text: str) -> list[set[str]]:
    """The features of each sentence that has a word."""
    words = (set(WORD.findall(s)) for s in SENTENCE_END.split(text.lower()))
    return [{f for w in some for f in features(w)} for some in words if some]


def _telling(sample: DataFrame, rate: float) -> list[str]:
    """Features that are in clearly more toxic documents than chance would have it.

    Counted on the executors.  Those within two standard errors of the usual share tell
    nothing, and leaving them out keeps the model small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()),
                                               pa.array([toxic[f] for f in seen], pa.int64())], ["feature", "n", "toxic"])

        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                every = set().union(*_bags(text))
                seen.update(every)
                toxic.update(every if label else ())
                if len(seen) > 300_000:
                    yield rows()
                    seen.clear(), toxic.clear()
        yield rows()

    counts = sample.select("text", "label").mapInArrow(count, "feature string, n long, toxic long")
    found = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(
        (F.col("n") >= LEAST_DOCS) & (F.col("toxic") / F.col("n") - rate > 2 * F.sqrt(rate * (1 - rate) / F.col("n"))))
    return sorted(r["feature"] for r in found.select("feature").collect())


def _train(kept: list[str], rows: pa.Table) -> SentenceModel:
    """Maximum likelihood of the document labels under noisy-or, by gradient steps (Adam)."""
    index = {f: i for i, f in enumerate(kept)}
    labels = rows["label"].to_numpy().astype(np.float64)
    empty = rows["empty"].to_numpy().astype(np.float64)  # sentences for which only the bias counts
    column, sentence, doc = [], [], []
    for d, bags in enumerate(rows["bags"].to_pylist()):
        for ids in bags:
            column += ids
            sentence += [len(doc)] * len(ids)
            doc.append(d)
    column, sentence, doc = (np.array(x, np.int64) for x in (column, sentence, doc))
    weights, bias = np.zeros(len(index)), -5.0
    first, second = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, EPOCHS + 1):
        z = bias + np.bincount(sentence, weights[column], len(doc))
        total = np.bincount(doc, np.logaddexp(0, z), len(labels)) + empty * np.logaddexp(0, bias)
        # Slope of the loss by the summed log-odds of a document's sentences.
        slope = (1 - labels / np.maximum(-np.expm1(-total), 1e-9)) / len(labels)
        by_sentence = slope[doc] / (1 + np.exp(-z))
        grad = np.append(np.bincount(column, by_sentence[sentence], len(index)) + PENALTY * weights / max(1, len(index)) ** 0.5,
                         by_sentence.sum() + (slope * empty).sum() / (1 + np.exp(-bias)))
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], float(np.clip(bias - move[-1], -12, 5))
    return SentenceModel(bias, {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> SentenceModel:
    """Fit on ``sample_docs`` of the labelled documents (all, if fewer), the first by a hash of their id.

    Rows without a text, an id or a label are left out.  Without a toxic example every score is
    close to zero.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label"))
              .join(docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id")), "id", "left_semi")
              .orderBy(F.xxhash64("id", F.lit("toxicity")), "id").limit(sample_docs))
    # The sample has at most sample_docs short rows, so it is broadcast.
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                    .join(F.broadcast(picked), "id"), "toxicity-sample")
    size, toxic = sample.select(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    kept = _telling(sample, (toxic + 0.5) / (size + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {f: i for i, f in enumerate(kept)}
        for batch in batches:
            bags = [[[index[f] for f in bag if f in index] for bag in _bags(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([sum(not b for b in x) for x in bags], pa.int32()),
                 pa.array([[sorted(b) for b in x if b] for x in bags], pa.list_(pa.list_(pa.int32())))], ["id", "label", "empty", "bags"])

    coded = sample.select("id", "text", "label").mapInArrow(
        encode, T.StructType([sample.schema["id"], *T.StructType.fromDDL("label int, empty int, bags array<array<int>>")]))
    return _train(kept, coded.toArrow().sort_by("id"))


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``offending``: its worst sentences, as (start, end, score).

    Only texts that reach the threshold have offending sentences: those at least half as likely
    to be toxic as the worst one, in their order.  A text without words, or a null one, has score
    0.  Columns of the input with these names are replaced.
    """
    added = T.StructType.fromDDL("score double, offending array<struct<start:int,end:int,score:double>>")
    rest = [c for c in docs.columns if c not in added.names]
    place, shared = rest.index(text_col), docs.sparkSession.sparkContext.broadcast(model)

    def worst(text: str) -> list[dict]:
        found = shared.value.sentences(text)
        top = max(s for *_, s in found)
        return [{"start": a, "end": b, "score": s} for a, b, s in found if s >= top / 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            texts = batch.column(place).to_pylist()
            scores = [shared.value.score(t) for t in texts]
            found = [worst(t) if s >= threshold else [] for t, s in zip(texts, scores)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, kind)],
                                             [*rest, *added.names])

    kept = docs.select(*(F.col(f"`{c}`") for c in rest))
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + added.fields))
