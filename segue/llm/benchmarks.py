"""Documents that contain benchmark passages, also with some words replaced: spaced seeds.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.tables import key_filter, maybe_in, stored

#: A seed compares two words, ignores this many, and compares two more: 11011 and 1100011.
IGNORED = (1, 3)
#: Items of fewer words are sought by pairs of words: with one word replaced, they may share no longer seed.
SEED_WORDS = 7
#: Words of a passage that are compared at once, and the share of them that has to be equal.
WINDOW_WORDS = 20
SIMILARITY = 0.8


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits.

    A text that begins or ends with another sign has an empty word there.
    """
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _from(values: str, start: int) -> str:
    return f"slice({values}, {start + 1}, size({values}))"


def seeds(df: DataFrame) -> DataFrame:
    """One row for each seed of ``words``: its hash, where it begins, and whether it is just a pair of words.

    A mask lays down which word positions enter the hash.  A word replaced at an ignored
    position leaves the hash as it is.  At the end of a text a seed has the words there are.
    """
    pairs = df.withColumn("pairs", F.expr(f"zip_with(words, {_from('words', 1)}, (a, b) -> xxhash64(a, b))"))
    masks = [f"zip_with(pairs, {_from('pairs', 2 + n)}, (a, b) -> xxhash64(a, b, {n}))" for n in IGNORED]
    keep = [c for c in df.columns if c != "words"]
    # Counted before the arrays are dealt out, or each seed would carry all words of its text along.
    counted = pairs.select(*keep, "pairs", F.expr("size(words)").alias("n"))
    rows = counted.select(*keep, "n", F.posexplode(F.expr(f"concat(pairs, {', '.join(masks)})")).alias("at", "seed"))
    return rows.select(*keep, "seed", F.expr("at % n").alias("at"), F.expr("at < n").alias("pair"))


def _matches() -> Column:
    """For each word of the item beside which the document has one: 1 if they are equal, else 0."""
    return F.expr("""zip_with(slice(item_words, greatest(-shift, 0) + 1, size(item_words)),
        slice(words, greatest(shift, 0) + 1, greatest(least(size(item_words) + least(shift, 0), size(words) - greatest(shift, 0)), 0)),
        (a, b) -> if(a = b, 1, 0))""")


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, matched, start): documents with a passage of a benchmark item.

    Seeds that a document shares with an item lay the two texts side by side.  There has to be
    a window of WINDOW_WORDS words, or the whole item if it is shorter, in which at least
    SIMILARITY of the words are equal, each at its place.  With that share equal, some seed is
    always shared, so nothing is missed.  ``matched`` is the most equal words in a window and
    ``start`` the word of the document at which the item begins (negative if only its later
    part is there).  Items of a single word are no passages; they, null texts and null ids are never found.
    Each pair of a document and an item has one row, also if rows are repeated.
    """
    bench = (items.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
             .withColumn("words", F.array_remove("words", F.xxhash64(F.lit("")))).where("item is not null and size(words) >= 2").distinct())
    bench = stored(bench.withColumn("key", F.xxhash64("item", "words")), "benchmark")
    short = F.expr(f"size(words) < {SEED_WORDS}").alias("short")
    known = stored(seeds(bench.select("key", "words", short)).where("pair = short").select(
        "key", "seed", F.col("at").alias("item_at")), "benchmark-seeds")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    hits = maybe_in(seeds(texts.select("id", word_hashes(F.col("text")).alias("words"))).drop("pair"), "seed",
                    key_filter(known, "seed"))
    shifts = stored(hits.join(known, "seed").select("id", "key", F.expr("at - item_at").alias("shift")).distinct(), "shifts")
    # Only documents with hits are read out again; their texts are joined to the places found.
    found = maybe_in(texts.withColumn("id_hash", F.xxhash64("id")), "id_hash",
                     key_filter(shifts.select(F.xxhash64("id").alias("id_hash")), "id_hash"))
    beside = (shifts.join(bench.select("key", "item", F.col("words").alias("item_words")), "key")
              .join(found.select("id", word_hashes(F.col("text")).alias("words")), "id"))
    need = f"least({WINDOW_WORDS}, size(item_words))"
    windows = f"transform(sequence(1, greatest(size(m) - {need} + 1, 1)), i -> aggregate(slice(m, i, {need}), 0, (s, x) -> s + x))"
    return (beside.select("id", "item", "shift", F.expr(need).alias("need"), _matches().alias("m"), "item_words")
            .select("id", "item", "shift", "need", F.expr(f"array_max({windows})").alias("matched"))
            .where(F.col("matched") >= F.lit(SIMILARITY) * F.col("need"))
            .groupBy("id", "item").agg(F.max(F.struct("matched", F.col("shift").alias("start"))).alias("best"))
            .select("id", "item", "best.matched", "best.start"))
