"""Language proportions of documents: a mixture of letter-trigram models fitted per document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to this many buckets.
BUCKETS = 1 << 16
#: Added to every trigram count.
SMOOTHING = 0.3
#: A task counts this many languages at once, and hands its counts on before it takes up another.
COUNTED_AT_ONCE = 256
UNDETERMINED = "und"
#: Type of the column that ``identify`` adds.
LANGUAGES = "array<struct<lang:string,proportion:double>>"
#: Steps of expectation-maximisation for each set of languages.
EM_ROUNDS = 20


@cache
def _letters() -> np.ndarray:
    """For every code point its own value if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the trigrams around each letter of the lower-cased text; other signs count as gaps."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    signs = np.zeros(len(codes) + 2, np.uint32)
    signs[1:-1] = _letters()[codes]
    mixed = signs[:-2] * np.uint32(0x9E3779B1) ^ signs[1:-1] * np.uint32(0x85EBCA77) ^ signs[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ mixed >> np.uint32(15))[signs[1:-1] > 0] & np.uint32(BUCKETS - 1)


class LanguageModel:
    """Trigram probabilities of each language: ``rows[bucket, language]``."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts.astype(np.float64) + SMOOTHING
        self.rows = np.ascontiguousarray((smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32))

    def proportions(self, text: str | None) -> list[tuple[str, float]]:
        """Languages of a text with their proportions, largest first; empty without letters.

        The proportions maximise the mixture likelihood of the text's trigrams, by
        expectation-maximisation.  The set of languages is the one with the best penalised
        likelihood (half the logarithm of the number of trigrams for each language) met when
        the weakest language is taken out again and again.
        """
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return []
        like = self.rows[grams]
        penalty = 0.5 * np.log(len(grams) + 1)
        single = np.log(like).sum(axis=0, dtype=np.float64)
        best = int(single.argmax())
        # The likelihood is concave in the proportions: its slope at the best single language
        # bounds what any mixture could add.
        gain = ((like / like[:, best:best + 1]).mean(axis=0, dtype=np.float64).max() - 1) * len(grams)
        if gain <= penalty:
            return [(self.languages[best], 1.0)]
        chosen, top = ([best], np.ones(1)), single[best] - penalty
        kept = np.arange(len(self.languages))
        while len(kept) > 1:
            part = like if len(kept) == like.shape[1] else np.ascontiguousarray(like[:, kept])
            share = np.full(len(kept), 1 / len(kept), np.float32)
            for _ in range(EM_ROUNDS):
                share = share * (part.T @ (1 / (part @ share))) / len(grams)
            value = np.log(part @ share).sum(dtype=np.float64) - penalty * len(kept)
            if value > top:
                chosen, top = (kept, share / share.sum()), value
            kept = np.delete(kept, share.argmin())
        order = np.argsort(-np.asarray(chosen[1]), kind="stable")
        return [(self.languages[chosen[0][i]], float(chosen[1][i])) for i in order]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled row, on the executors; the model is on the driver.

    Rows without a language or text are left out.  The counts have at most BUCKETS rows per
    language, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, total in totals.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                                  pa.array(total[used])], ["lang", "bucket", "n"])
            totals.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in totals:
                    if len(totals) == COUNTED_AT_ONCE:
                        yield from rows()
                    totals[lang] = np.zeros(BUCKETS, np.int64)
                grams = trigrams(text)
                if len(grams) < BUCKETS // 8:
                    np.add.at(totals[lang], grams, 1)
                else:
                    totals[lang] += np.bincount(grams, minlength=BUCKETS)
        yield from rows()

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names, codes = np.unique(np.asarray(table["lang"].to_pylist(), dtype=object), return_inverse=True)
    out = np.zeros((len(names), BUCKETS), np.int64)
    out[codes, table["bucket"].to_numpy()] = table["n"].to_numpy()
    return LanguageModel([str(x) for x in names], out)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``languages``: array of (lang, proportion), largest first.

    A text that is null or has no letter gets an empty array, and so does every text if the
    model has learned no language.  Columns of the input are kept as they are, but for one
    that is already called ``languages``: it is replaced.
    """
    rest = [c for c in docs.columns if c != "languages"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Only the text goes to Python and only its languages come back, so that no task holds the other columns or a second copy of the text there.
    @F.arrow_udf(LANGUAGES)
    def languages(texts: pa.Array) -> pa.Array:
        found = [[{"lang": lang, "proportion": p} for lang, p in shared.value.proportions(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("proportion", pa.float64())])))

    return docs.select(*(F.col(f"`{c}`") for c in rest), languages(F.col(f"`{text_col}`")).alias("languages"))
