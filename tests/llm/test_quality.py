"""Measures and quality rules against plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from segue.llm import quality

SCHEMA = "doc_id long, text string, counts int, broken int, judged int"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    places = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_stop_words": sum(w.lower() in quality.STOP_WORDS for w in words), "n_repeat_words": len(places),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines))}


def test_counts(spark):
    rng = random.Random(1)
    parts = ["owl", "The", "été", "😀", "#1", "<b>", "a|b", " ", "  ", "\n", "\t", "\v", " ", "\r\n", "zu"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", ""]) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += ["", " \n ", "a a a", "a a a a", "a b c a b c a b", "x y z\nx y z\n"]
    rows = spark.createDataFrame([(n, t, 1, 1, 1) for n, t in enumerate(texts)], SCHEMA)
    for row in quality.judge(rows).collect():
        assert row.counts.asDict() == expected(texts[row.id]), texts[row.id]


def test_rules(spark):
    rng = random.Random(4)
    letters = "abcdefgh"
    clean = " ".join(["the", *("".join(rng.choices(letters, k=5)) for _ in range(9))][n % 10] + rng.choice(letters) * (n % 10 > 0)
                     for n in range(200))
    texts = {1: clean, 2: clean[:100], 3: "the same words again and again. " * 40, 4: clean + " | $" * 40,
             5: clean.replace("the ", ""), 6: None, 7: "", 8: clean.replace(" ", ""), 9: clean + "\nx" * 40}
    rows = spark.createDataFrame([(n, t, 1, 1, 1) for n, t in texts.items()], SCHEMA)
    found = {r.id: r.broken for r in quality.judge(rows).collect()}
    assert found[1] == [] and found[2] == ["too_short"] and "repeated_words" in found[3]
    assert "symbols" in found[4] and found[5] == ["stop_words"] and found[6] == found[7] == ["too_short"]
    assert "word_length" in found[8] and "repeated_lines" in found[9]
    assert quality.judge(rows.where(F.lit(False))).collect() == []
    only = [quality.Rule("long", "n_words", most=10)]
    assert {r.id: r.broken for r in quality.judge(rows, only).collect()}[1] == ["long"]
    assert {len(r.broken) for r in quality.judge(rows, []).collect()} == {0}


def test_very_long_text(spark):
    """Very many words, half of them in one long repetition."""
    rows = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(
        F.array_join(F.sequence(F.lit(1), F.lit(200_000)), " "), F.repeat(F.lit(" owl"), 200_000)).alias("text"))
    counts = quality.judge(rows).first().counts
    assert (counts.n_words, counts.n_repeat_words) == (400_000, 200_000)
