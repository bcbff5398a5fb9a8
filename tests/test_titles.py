"""Title cleaning and canonical tokens: a table of cases and parity with MLlib."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from segue.functions.lists import ngrams
from segue.functions.titles import ENGLISH_STOP_WORDS, canonical_tokens, clean_title, count_tokens, tokenize

CASES = [
    ("t h r o w b a c k s", "throwbacks", ["throwbacks"]),
    ("sing a song", "sing a song", ["sing", "song"]),
    ("  Road Trip  ", "Road Trip", ["road", "trip"]),
    ("r a p", "rap", ["rap"]),
    ("c h i l l", "chil l", ["chil", "l"]),
    ("my a b mix", "myabmix", ["myabmix"]),
    ("the  best", "the  best", ["", "best"]),
    ("The", "The", []),
    ("", "", [""]),
    (None, "", [""]),
    ("   ", "", [""]),
    ("chill\t", "chill\t", ["chill"]),
    ("Été café", "Été café", ["été", "café"]),
]


@pytest.mark.parametrize("name,clean,tokens", CASES)
def test_title_cases(spark, name, clean, tokens):
    df = spark.createDataFrame([(name,)], "name string")
    row = df.select(clean_title("name").alias("c"), canonical_tokens("name").alias("t")).first()
    assert row.c == clean
    assert row.t == tokens


def test_stop_words_match_mllib(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


TEXTS = ["Chill Vibes", "the best of  2016", "  spaced  out  ", "tab\tseparated\twords", "",
         "UPPER lower MiXeD", "a", "sing a song", "new\nline", "ends with space ", "émoji 🔥 fire"]


def test_tokenizer_and_stop_words_parity(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    ml = StopWordsRemover(inputCol="raw", outputCol="ml").transform(
        Tokenizer(inputCol="text", outputCol="raw").transform(df))
    ours = ml.select("text", "raw", "ml", tokenize("text").alias("tok"),
                     F.filter(tokenize("text"), lambda t: ~F.array_contains(
                         F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS]), t)).alias("ours"),
                     count_tokens("text").alias("n"))
    for r in ours.collect():
        assert r.tok == r.raw, r.text
        assert r.ours == r.ml, r.text
        assert r.n == len(r.raw)


def test_ngrams_parity(spark):
    lists = [(["a", "b", "c"],), (["a"],), ([],), (["x", "y"],), (["p", "q", "p", "q"],)]
    df = spark.createDataFrame(lists, "words array<string>")
    ml = NGram(n=2, inputCol="words", outputCol="ml").transform(df)
    for r in ml.select("ml", ngrams("words", 2).alias("ours")).collect():
        assert r.ours == r.ml
