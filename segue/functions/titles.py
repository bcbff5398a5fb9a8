"""Playlist title normalisation and tokenisation as column expressions.

Cleaning trims spaces and joins letters that were typed with spaces between them
("r a p" -> "rap").  Tokens follow the behaviour of MLlib's ``Tokenizer`` (lower
case, split at each single whitespace character, trailing empty tokens dropped) and
``StopWordsRemover`` with its default English list, but as plain expressions so the
whole chain is one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark MLlib's default English stop-word list (StopWordsRemover, 181 words), in its own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# The six characters Java's \s matches: space, tab, newline, vertical tab, form feed, return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Spaced-out letters: first every " x y " becomes "xy", then a final "x y z" becomes "xyz".
SPACED_PAIR = r" (\w) (\w) "
SPACED_TAIL = r"(\w) (\w) (\w)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_title(c) -> Column:
    """Null -> '', trim spaces (U+0020 only), then collapse spaced-out letters."""
    trimmed = F.trim(F.coalesce(_col(c), F.lit("")))
    once = F.regexp_replace(trimmed, SPACED_PAIR, "$1$2")
    return F.regexp_replace(once, SPACED_TAIL, "$1$2$3")


def tokenize(c) -> Column:
    """Lower-case and split at each whitespace character, dropping trailing empty tokens.

    An empty string gives one empty token, like ``String.split`` in Java.
    """
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    parts = F.split(text, WHITESPACE_CLASS, -1)
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i).otherwise(F.lit(-1))))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last + 1))


def remove_stop_words(tokens, words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, F.lower(t)))


def canonical_tokens(c) -> Column:
    """Cleaned, tokenized title without stop words (an empty title gives [''])."""
    return remove_stop_words(tokenize(clean_title(c)))


def count_tokens(c) -> Column:
    """Number of tokens the tokenizer yields (null title counts as '')."""
    return F.size(tokenize(c))
