"""Term counts, corpus figures and frequent titles against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from segue.operators.popularity import frequent_values, ngram_statistics
from segue.operators.vocabulary import fit_vocabulary, term_statistics


def test_term_statistics_count_occurrences_and_documents(spark):
    rng = random.Random(3)
    docs = [[rng.choice(["a", "b", "c", "", None, "é"]) for _ in range(rng.randrange(9))] for _ in range(60)] + [None, []]
    want_tf = Counter(t for d in docs if d for t in d)
    want_df = Counter(t for d in docs if d for t in set(d))
    found = term_statistics(spark.createDataFrame([(d,) for d in docs], "terms array<string>"), "terms").collect()
    assert {r["term"]: (r["tf"], r["df"]) for r in found} == {t: (n, want_df[t]) for t, n in want_tf.items()}
    assert len(found) == len(want_tf)


def test_vocabulary_leaves_blank_and_rare_terms_out(spark):
    docs = spark.createDataFrame([(["x", "x", " ", None],), (["x", "y", " "],), (["z", "z", "z"],)], "features array<string>")
    assert [tuple(r) for r in fit_vocabulary(docs).collect()] == [("x", 1, 3, 2)]


def test_ngrams_of_missing_tracks_are_counted(spark):
    tracks = "tracks array<struct<track_uri:string>>"
    rows = [([("a",), ("a",), ("a",)],), ([("a",), ("a",)],), ([(None,), (None,)],), ([("a",)],), (None,)]
    found = {r["ngram"]: (r["tf"], r["df"]) for r in ngram_statistics(spark.createDataFrame(rows, tracks)).collect()}
    assert found == {"a a": (3, 2), " ": (1, 1)}


@pytest.mark.parametrize("support", [0.0, 1e-7, 0.002, 0.01, 0.2, 1.0])
def test_frequent_values_are_exact(spark, support):
    # Many titles just at, above and below the support, among thousands of single ones.
    titles = [f"t{i}" for i in range(40) for _ in range(2 * i)] + [f"rare {i}" for i in range(2400)] + [None] * 40
    random.Random(1).shuffle(titles)
    rows = spark.createDataFrame([(t,) for t in titles], "name string").repartition(7)
    want = {t: n for t, n in Counter(titles).items() if t is not None and n / len(titles) >= support}
    assert {r["name"]: r["rows"] for r in frequent_values(rows, "name", support).collect()} == want


def test_frequent_values_of_nothing(spark):
    assert frequent_values(spark.createDataFrame([], "name string"), "name", 0.1).collect() == []
    assert frequent_values(spark.createDataFrame([(None,)] * 3, "name string"), "name", 0.1).collect() == []
