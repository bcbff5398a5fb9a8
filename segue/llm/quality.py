"""Quality rules for documents: a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
NO_SPACE = r"[^ \t-\r]"
NO_SYMBOL = "[^#*$%&|<>]"
#: Bits that hold the place of a word in its text, which is below 2 ** 30.
PLACES = (1 << 30) - 1
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = sorted(set(("a an and are as at be by for from in is it not of on or that the this to was with "
                         "als auf aus das dem den der des die ein eine im ist mit nicht sich sie und von zu "
                         "au ce dans du elle en est et il la le les ne pas pour que qui sur un une "
                         "al con de del el es las lo los no para por se su una y").split()))


class Rule(NamedTuple):
    """``part`` divided by ``whole`` (1 if not given) lies between ``least`` and ``most``."""

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None


#: Rules that every text must pass, and those that a clean text passes with room to spare.
BASE_RULES = (Rule("too_short", "n_words", least=50),
              Rule("repeated_words", "n_repeat_words", "n_words", most=0.5))
TEXT_RULES = (Rule("word_length", "word_chars", "n_words", least=2, most=15),
              Rule("symbols", "n_symbols", "n_words", most=0.1),
              Rule("stop_words", "n_stop_words", "n_words", least=0.02),
              Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _twins(order: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
    """Places of the entries of a sorted array that are the same as the one before or after."""
    pairs = F.zip_with(order, F.slice(order, 2, F.size(order)), lambda x, y: F.when(same(x, y), F.array(place(x), place(y))))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))


def _repeated(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more.

    Sorting puts equal windows side by side.  Hashes are sorted first, each with its place in the
    low bits; only windows that share one are then sorted and compared by their words.
    """
    def window(i: Column) -> list[Column]:
        return [F.get(words, i).alias("a"), F.get(words, i + 1).alias("b"), F.get(words, i + 2).alias("c")]

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(*window(i)).bitwiseAND(~PLACES).bitwiseOR(i.cast("long")))
    maybe = _let(F.sort_array(keys), lambda s: _twins(s, lambda x, y: x.bitwiseXOR(y).between(0, PLACES),
                                                      lambda x: x.bitwiseAND(PLACES).cast("int")))
    windows = F.sort_array(F.transform(maybe, lambda i: F.struct(*window(i), i.alias("at"))))
    starts = _let(windows, lambda s: _twins(
        s, lambda x, y: (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), lambda x: x["at"]))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    return F.when(F.size(words) > 3, F.size(covered)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts of a text as one struct of longs; a null text counts as empty.

    Words are runs without ASCII white space.  ``n_lines`` are the lines with a word and
    ``n_dup_lines`` those equal to an earlier one; characters are code points.
    """
    text = F.coalesce(text, F.lit(""))
    stop_words = {spelt(w) for w in STOP_WORDS for spelt in (str.lower, str.capitalize, str.upper)}
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))

    def counts(w: Column, x: Column) -> Column:
        found = {
            "n_words": F.size(w),
            "word_chars": F.aggregate(w, F.lit(0), lambda n, word: n + F.length(word)),
            "n_symbols": F.length(F.regexp_replace(text, NO_SYMBOL + "+", "")),
            "n_stop_words": F.size(F.filter(w, lambda word: word.isin(*stop_words))),
            "n_repeat_words": _repeated(w),
            "n_lines": F.size(x),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
        }
        return F.struct(*(c.cast("long").alias(name) for name, c in found.items()))

    return _let(words, lambda w: _let(lines, lambda x: counts(w, x)))


def broken(rules: Sequence[Rule], counts: Column) -> Column:
    """Names of the rules that a text with these counts breaks, in the order of the table.

    Ratios are compared as products, so that a whole of zero breaks no upper limit.
    """
    tests = []
    for rule in rules:
        part, whole = counts[rule.part], counts[rule.whole] if rule.whole else F.lit(1)
        fails = F.lit(False)
        if rule.least is not None:
            fails |= part < whole * F.lit(rule.least)
        if rule.most is not None:
            fails |= part > whole * F.lit(rule.most)
        tests.append(F.when(fails, F.lit(rule.name)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def judge(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + TEXT_RULES, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, counts, broken) of every row: its measures and the rules that it breaks.

    Null and empty texts have only zeros and are too short.  Each row is judged alone, whole
    and by built-in functions only: repeated ids and rows stay as they are, an empty table gives
    none, other columns are not read, and a very long text takes memory for its own words.
    """
    judged = _let(measures(F.col(text_col)), lambda m: F.struct(m.alias("counts"), broken(rules, m).alias("broken")))
    return docs.select(F.col(id_col).alias("id"), judged.alias("judged")).select("id", "judged.*")
