"""Feature bags, vocabularies, sparse vectors, dictionaries and string indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.lists import is_blank
from segue.operators import entries as ent
from segue.operators import similarity as sim
from segue.operators import vocabulary as voc
from segue.operators.features import merge_features as bags
from segue.plans.common import (feature_vectors, feature_vocabulary, load_corpus, load_queries,
                                track_vocabulary)


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, source, features): title tokens, track URIs, artist URIs, with repeats."""
    corpus = bags(load_corpus(spark, data_dir)).withColumn("source", F.lit("corpus"))
    queries = bags(load_queries(spark, data_dir)).withColumn("source", F.lit("query"))
    return corpus.unionByName(queries).select("pid", "source", "features")


def fit_feature_vocabulary(spark: SparkSession, data_dir: str, min_df: int = voc.DEFAULT_MIN_DF,
                           size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """(term, tid, tf, df) over corpus feature bags (title words, tracks, artists)."""
    return feature_vocabulary(load_corpus(spark, data_dir), min_df, size)


def fit_track_vocabulary(spark: SparkSession, data_dir: str, min_df: int = voc.DEFAULT_MIN_DF,
                         size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """(term, tid, tf, df) over corpus track URIs."""
    return track_vocabulary(load_corpus(spark, data_dir), min_df, size)


def count_vectorize_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, indices, counts) for every corpus playlist over the feature vocabulary."""
    corpus = load_corpus(spark, data_dir)
    return feature_vectors(corpus, feature_vocabulary(corpus))


def vectorize_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, indices, counts) for every query with the vocabulary fitted on the corpus."""
    corpus = load_corpus(spark, data_dir)
    return feature_vectors(load_queries(spark, data_dir), feature_vocabulary(corpus))


def _both_vectors(spark, data_dir):
    corpus = load_corpus(spark, data_dir)
    vocab = feature_vocabulary(corpus).persist()
    c = feature_vectors(corpus, vocab).withColumn("source", F.lit("corpus"))
    q = feature_vectors(load_queries(spark, data_dir), vocab).withColumn("source", F.lit("query"))
    return c.unionByName(q)


def filter_by_vector_size(spark: SparkSession, data_dir: str, min_terms: int = sim.DEFAULT_MIN_TERMS) -> DataFrame:
    """(pid, source, n_terms) of playlists and queries with enough in-vocabulary terms."""
    v = _both_vectors(spark, data_dir).withColumn("n_terms", F.size("indices").cast("int"))
    return v.where(F.col("n_terms") >= min_terms).select("pid", "source", "n_terms")


def _lengths(playlists: DataFrame, vocab: DataFrame) -> DataFrame:
    b = bags(playlists)
    v = voc.count_vectorize(b, vocab)
    return (b.select("pid", F.size("features").cast("int").alias("plen"))
            .join(v.select("pid", F.size("indices").cast("int").alias("vlen")), "pid"))


def vector_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, plen, vlen): bag length and distinct in-vocabulary terms per corpus playlist."""
    corpus = load_corpus(spark, data_dir)
    return _lengths(corpus, feature_vocabulary(corpus))


def vocabulary_coverage(spark: SparkSession, data_dir: str, min_terms: int = sim.DEFAULT_MIN_TERMS) -> DataFrame:
    """Bag lengths before and after vectorizing for corpus and queries."""
    corpus = load_corpus(spark, data_dir)
    vocab = feature_vocabulary(corpus).persist()
    parts = []
    for source, df in (("corpus", corpus), ("query", load_queries(spark, data_dir))):
        lengths = _lengths(df, vocab)
        parts.append(lengths.agg(
            F.count(F.lit(1)).cast("long").alias("playlists"),
            F.avg(F.col("plen").cast("double")).alias("mean_plen"),
            F.avg(F.col("vlen").cast("double")).alias("mean_vlen"),
            F.max("plen").cast("int").alias("max_plen"), F.max("vlen").cast("int").alias("max_vlen"),
            F.count_if((F.col("plen") > 0) & (F.col("vlen") == 0)).cast("long").alias("emptied"),
            F.count_if(F.col("vlen") < min_terms).cast("long").alias("too_small"),
        ).select(F.lit(source).alias("source"), "*"))
    return parts[0].unionByName(parts[1])


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, uri, id): dense 0-based ids of track, album and artist URIs."""
    return voc.build_dictionary(load_corpus(spark, data_dir))


def encode_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, pos, tid, alid, arid) for every corpus entry with three known URIs."""
    corpus = load_corpus(spark, data_dir)
    dictionary = voc.build_dictionary(corpus).persist()
    return voc.encode_triples(ent.flatten_playlists(corpus), dictionary)


def _track_labels(corpus):
    entries = (corpus.select(F.explode(F.col("tracks.track_uri")).alias("track_uri"))
               .where(~is_blank("track_uri")))
    return voc.string_labels(entries, "track_uri")


def decode_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(index, label, entries): the track label table, most frequent first."""
    return _track_labels(load_corpus(spark, data_dir))


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pid, pos, track_uri, index) for query seeds whose track the corpus has seen."""
    labels = _track_labels(load_corpus(spark, data_dir))
    seeds = (load_queries(spark, data_dir).select("pid", F.explode("tracks").alias("t"))
             .select("pid", F.col("t.pos").alias("pos"), F.col("t.track_uri").alias("track_uri")))
    return voc.index_strings(seeds, "track_uri", labels).select("pid", "pos", "track_uri", "index")


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tid, term, track_name, artist_name): readable names for the track vocabulary."""
    corpus = load_corpus(spark, data_dir)
    vocab = track_vocabulary(corpus)
    names = (ent.flatten_playlists(corpus).select(F.col("track_uri").alias("term"), "track_name", "artist_name")
             .distinct())
    return vocab.join(names, "term").select("tid", "term", "track_name", "artist_name")


def fit_artist_vocabulary(spark: SparkSession, data_dir: str, min_df: int = voc.DEFAULT_MIN_DF,
                          size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """(term, tid, tf, df) over corpus artist URIs: the vocabulary of the artist search."""
    return track_vocabulary(load_corpus(spark, data_dir), min_df, size, field="artist_uri")


def fit_title_vocabulary(spark: SparkSession, data_dir: str, min_df: int = voc.DEFAULT_MIN_DF,
                         size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """(term, tid, tf, df) over canonical title words of corpus playlists (empty tokens
    dropped), the vocabulary of a title-only search."""
    corpus = load_corpus(spark, data_dir)
    return voc.fit_vocabulary(bags(corpus, tracks=False, artists=False), min_df=min_df, size=size)
