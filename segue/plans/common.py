"""Stages shared by the jobs: corpus, vocabularies, vectors and neighbour search."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.minhash import DEFAULT_SEED, DEFAULT_TABLES, hash_parameters
from segue.operators import continuation as cont
from segue.operators import similarity as sim
from segue.operators import vocabulary as voc
from segue.operators.features import merge_features
from segue.operators.id_lists import id_lists
from segue.operators.snapshots import latest_snapshots
from segue.operators.voting import ranked_votes
from segue.sources import tables


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per pid, its latest snapshot."""
    return latest_snapshots(tables.read_playlists(spark, data_dir))


def load_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_challenge_set(spark, data_dir)


def track_vocabulary(corpus: DataFrame, min_df: int = voc.DEFAULT_MIN_DF,
                     size: int = voc.DEFAULT_SIZE, field: str = "track_uri") -> DataFrame:
    """(term, tid, tf, df) of corpus track (or artist) URIs."""
    return voc.fit_vocabulary(corpus, F.col("tracks")[field], min_df, size)


def feature_vocabulary(corpus: DataFrame, min_df: int = voc.DEFAULT_MIN_DF,
                       size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """(term, tid, tf, df) of merged features (title words, tracks, artists) of the corpus."""
    return voc.fit_vocabulary(merge_features(corpus), min_df=min_df, size=size)


def feature_vectors(playlists: DataFrame, vocab: DataFrame) -> DataFrame:
    return voc.count_vectorize(merge_features(playlists), vocab)


class Search:
    """The search inputs of one corpus / query set, built lazily and reused.

    The fitted vocabularies are kept on the instance so the vectors of corpus and
    queries, the neighbour search and the votes all use the same ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, tables_: int = DEFAULT_TABLES,
                 seed: int = DEFAULT_SEED, min_terms: int = sim.DEFAULT_MIN_TERMS,
                 playlists: DataFrame | None = None, queries: DataFrame | None = None,
                 title: bool = True, artists: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.params = hash_parameters(tables_, seed)
        self.min_terms = min_terms
        self.title, self.artists = title, artists
        raw = playlists if playlists is not None else tables.read_playlists(spark, data_dir)
        # The corpus feeds the vocabularies, the vectors and the votes; keep one copy of what they need.
        kept = [c for c in ("pid", "name", "num_edits", "num_followers", "num_tracks") if c in raw.columns]
        uris = F.arrays_zip("tracks.track_uri", "tracks.artist_uri").alias("tracks")
        self.corpus = latest_snapshots(raw).select(*kept, uris).persist(StorageLevel.MEMORY_AND_DISK)
        self.queries = queries if queries is not None else load_queries(spark, data_dir)
        self._feature_vocab = None
        self._track_vocab = None
        self._corpus_sets = None
        self._track_lists = None

    @property
    def feature_vocab(self) -> DataFrame:
        if self._feature_vocab is None:
            self._feature_vocab = voc.fit_vocabulary(self.bags(self.corpus)).persist()
        return self._feature_vocab

    @property
    def track_vocab(self) -> DataFrame:
        if self._track_vocab is None:
            self._track_vocab = track_vocabulary(self.corpus).persist()
        return self._track_vocab

    def release(self) -> None:
        """Drop the cached corpus, vocabularies and index (after results are written)."""
        for df in (self.corpus, self._feature_vocab, self._track_vocab, self._corpus_sets, self._track_lists):
            if df is not None:
                df.unpersist()

    def bags(self, playlists: DataFrame) -> DataFrame:
        """(pid, features) with the feature parts this search uses."""
        return merge_features(playlists, title=self.title, artists=self.artists)

    def corpus_vectors(self) -> DataFrame:
        return voc.count_vectorize(self.bags(self.corpus), self.feature_vocab)

    def query_vectors(self) -> DataFrame:
        return voc.count_vectorize(self.bags(self.queries), self.feature_vocab)

    def corpus_sets(self) -> DataFrame:
        """The search index: searchable corpus sets with their signatures, built once."""
        if self._corpus_sets is None:
            sets = sim.item_sets(voc.index_sets(self.bags(self.corpus), self.feature_vocab), self.min_terms)
            self._corpus_sets = sim.with_signatures(sets, self.params).persist(StorageLevel.MEMORY_AND_DISK)
        return self._corpus_sets

    def track_lists(self) -> DataFrame:
        """(recpid, tids): the vocabulary tracks on each corpus list, repeats included."""
        if self._track_lists is None:
            self._track_lists = self._lists(self.track_vocab).persist(StorageLevel.MEMORY_AND_DISK)
        return self._track_lists

    def _lists(self, index: DataFrame) -> DataFrame:
        entries = self.corpus.select("pid", F.explode("tracks.track_uri").alias("term"))
        return id_lists(entries.join(index.select("term", "tid").hint("shuffle_hash"), "term").select("pid", "tid")).toDF("recpid", "tids")

    def query_sets(self) -> DataFrame:
        return sim.item_sets(voc.index_sets(self.bags(self.queries), self.feature_vocab), self.min_terms)

    def neighbors(self, k: int = sim.DEFAULT_K, exact: bool = False) -> DataFrame:
        """(pid, rank, recpid, distance) for the queries."""
        if exact:
            return sim.exact_neighbors(self.query_sets(), self.corpus_sets(), k)
        return sim.batch_neighbors(self.query_sets(), self.corpus_sets(), k, self.params)

    def seeds(self) -> DataFrame:
        return cont.seed_tracks(self.queries)

    def votes(self, neighbors: DataFrame) -> DataFrame:
        """(pid, track_uri, votes) of all tracks on the neighbours' lists, also those outside the vocabulary."""
        index = track_vocabulary(self.corpus, min_df=1, size=2 ** 31 - 1).persist()
        return self._named(ranked_votes(neighbors, self._lists(index)), index).select("pid", "track_uri", "votes")

    @staticmethod
    def _named(ranked: DataFrame, index: DataFrame) -> DataFrame:
        return ranked.join(index.select("tid", F.col("term").alias("track_uri")), "tid").select("pid", "rank", "track_uri", "votes", "tid")

    def ranked_candidates(self, neighbors: DataFrame, limit: int | None = None, new: bool = False) -> DataFrame:
        """(pid, rank, track_uri, votes, tid): voted vocabulary tracks, with ``new`` without the query's seeds."""
        seeds = None
        if new:
            index = self.track_vocab.select(F.col("term").alias("track_uri"), "tid")
            seeds = id_lists(self.seeds().join(index, "track_uri").select("pid", "tid")).toDF("pid", "tids")
        return self._named(ranked_votes(neighbors, self.track_lists(), seeds, limit), self.track_vocab)
