"""Vocabularies, dictionaries, sparse count vectors and string indexing.

A vocabulary follows the semantics of MLlib's ``CountVectorizer.fit``: a term is
kept when it occurs in at least ``min_df`` documents, kept terms are ranked by total
occurrences (``tf``) with ties broken by the term itself, and the first ``size``
survive.  ``tid`` is the 1-based rank; vector indices are ``tid - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import is_blank
from segue.operators.id_lists import id_lists
from segue.operators.ranking import global_row_number

DEFAULT_MIN_DF = 2
DEFAULT_SIZE = 2_000_000


def term_statistics(docs: DataFrame, terms: Column | str, term: str = "term") -> DataFrame:
    """(term, tf, df) of the term lists in ``docs``, one row per document.

    Each list is sorted in its row, where a term's first occurrence is then easy to tell.  So both
    counts come from one aggregation that is combined before the shuffle: what is shuffled grows
    with the number of different terms, not with the pairs of a term and a document.
    """
    lists = docs.select(F.sort_array(terms).alias("_sorted"))
    marked = F.transform("_sorted", lambda value, i: F.struct(
        value.alias(term), ((i == 0) | ~F.get("_sorted", i - 1).eqNullSafe(value)).alias("_first")))
    return (lists.select(F.inline(marked)).groupBy(term)
            .agg(F.count(F.lit(1)).alias("tf"), F.count_if("_first").alias("df")))


def fit_vocabulary(docs: DataFrame, terms: Column | str = "features", min_df: int = DEFAULT_MIN_DF,
                   size: int = DEFAULT_SIZE) -> DataFrame:
    """(term, tid, tf, df) for non-blank terms in at least ``min_df`` docs, the ``size`` most frequent."""
    stats = term_statistics(docs, terms).where((F.col("df") >= min_df) & ~is_blank("term"))
    ranked = global_row_number(stats, [("tf", False), ("term", True)], "tid")
    return ranked.where(F.col("tid") <= size).select("term", F.col("tid").cast("int").alias("tid"), "tf", "df")


def bag_terms(bags: DataFrame, col: str = "features") -> DataFrame:
    """(pid, term) per bag entry."""
    return bags.select("pid", F.explode(col).alias("term"))


def count_vectorize(bags: DataFrame, vocab: DataFrame, col: str = "features") -> DataFrame:
    """(pid, indices, counts): sorted in-vocabulary indices (tid - 1) with their counts.

    Unknown terms drop out; a bag with none keeps its row with two empty arrays.
    """
    index = vocab.select("term", (F.col("tid") - 1).cast("int").alias("index"))
    hits = (bag_terms(bags, col).join(index, "term")
            .groupBy("pid", "index").agg(F.count(F.lit(1)).cast("int").alias("count")))
    vectors = hits.groupBy("pid").agg(F.array_sort(F.collect_list(F.struct("index", "count"))).alias("_v"))
    return (bags.select("pid").join(vectors, "pid", "left")
            .select("pid",
                    F.coalesce(F.col("_v.index"), F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.col("_v.count"), F.array().cast("array<int>")).alias("counts")))


def index_sets(bags: DataFrame, vocab: DataFrame, col: str = "features") -> DataFrame:
    """(pid, indices): sorted distinct in-vocabulary indices per bag, put together in numpy.

    Bags without any known term have no row; search needs the sets only.
    """
    # The vocabulary is the small side: with it in a hash table, the terms of all bags need no sort.
    index = vocab.select("term", (F.col("tid") - 1).cast("int").alias("index")).hint("shuffle_hash")
    return id_lists(bag_terms(bags, col).join(index, "term").select("pid", "index"), distinct=True).withColumnRenamed("ids", "indices")


def build_dictionary(corpus: DataFrame) -> DataFrame:
    """(kind, uri, id): dense 0-based ids for distinct track, album and artist URIs,
    numbered within each kind in ascending URI order."""
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col("tracks")[f"{kind}_uri"].alias("uris"))
                      for kind in ("track", "album", "artist")))
    lists = corpus.select(F.explode(kinds).alias("k"))
    distinct = lists.select("k.kind", F.explode("k.uris").alias("uri")).where(~is_blank("uri")).distinct()
    numbered = global_row_number(distinct, [("kind", True), ("uri", True)], "_n")
    first = numbered.groupBy("kind").agg(F.min("_n").alias("_first"))
    return (numbered.join(F.broadcast(first), "kind")
            .select("kind", "uri", (F.col("_n") - F.col("_first")).alias("id")))


def encode_triples(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(pid, pos, tid, alid, arid) for entries whose three URIs all have ids."""
    def ids(kind, alias):
        return dictionary.where(F.col("kind") == kind).select(F.col("uri").alias(alias + "_uri"),
                                                              F.col("id").alias(alias))
    return (entries.join(ids("track", "tid"), entries.track_uri == F.col("tid_uri"))
            .join(ids("album", "alid"), entries.album_uri == F.col("alid_uri"))
            .join(ids("artist", "arid"), entries.artist_uri == F.col("arid_uri"))
            .select("pid", F.col("pos").cast("int"), "tid", "alid", "arid"))


def string_labels(labels: DataFrame, col: str) -> DataFrame:
    """(index, label, entries): StringIndexer's frequency-descending label order,
    ties by label, 0-based."""
    counts = labels.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).cast("long").alias("entries"))
    ranked = global_row_number(counts, [("entries", False), ("label", True)], "_n")
    return ranked.select((F.col("_n") - 1).alias("index"), "label", "entries")


def index_strings(df: DataFrame, col: str, labels: DataFrame) -> DataFrame:
    """Attach ``index`` for each value of ``col`` found in ``labels``; unseen values are
    skipped (StringIndexer with handleInvalid='skip')."""
    return df.join(labels.select(F.col("label").alias(col), "index"), col)


def decode_indices(df: DataFrame, col: str, labels: DataFrame, out: str = "label") -> DataFrame:
    """Map indices in ``col`` back to their labels (IndexToString)."""
    return df.join(labels.select(F.col("index").alias(col), F.col("label").alias(out)), col)


def vocabulary_table(terms: DataFrame, order: list[tuple[str, bool]], term: str = "term") -> DataFrame:
    """(term, tid): an ordered term list numbered from 1 in ``order``."""
    return global_row_number(terms, order, "tid").select(F.col(term).alias("term"), F.col("tid").cast("int"))
