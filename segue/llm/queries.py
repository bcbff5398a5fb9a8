"""The text jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm import (benchmarks, chat, language, negatives, neighbours, personal, pieces, quality, repair, simhash,
                       toxicity, urls, warc)
from segue.llm.tables import read


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the held-out fold of a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    model = language.fit(docs.where("not held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    main = F.try_element_at("languages", F.lit(1))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit(language.UNDETERMINED)).alias("lang_pred"),
                        F.coalesce(main["proportion"], F.lit(0.0)).alias("score"), "languages")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, fingerprints within 2 bits."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row for each document and item."""
    found = benchmarks.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "matched", "start")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled piece encodings of every document, with inclusion scores, and whether all give its text back."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.sample_encodings(docs, k=2, model=pieces.model_bytes(), read_back=True).drop("text")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = personal.find_personal(docs, personal.fit_shapes(docs))
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(3, 1))
    model = toxicity.fit(docs.where("not held_out"), read(spark, data_dir, "labels"))
    scored = toxicity.score_documents(docs, model, threshold=0.7)
    return scored.select("doc_id", "held_out", "score", F.expr("if(score >= 0.7, 1, 0)").alias("predicted"), "offending")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    found = neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


URL_RULES = [urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"),
             urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/"), urls.Rule("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules for hosts and paths and by the page's aliases."""
    judged = urls.judge(read(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, index them, and read every record back."""
    folder = warc.new_folder(spark, "warc")
    members = warc.normalise(warc.write_archives(read(spark, data_dir, "pages"), folder), folder)
    found = warc.read_records(members, payload=False)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations as training sequences, read them back, and sum up what came out."""
    ranks = chat.vocabulary()
    found = chat.read_conversations(chat.build_sequences(conversations, ranks), ranks)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the quality rules."""
    found = quality.judge(read(spark, data_dir, "documents"))
    counts = [f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    base = F.array(*(F.lit(rule.name) for rule in quality.BASE_RULES))
    return found.select(F.col("id").alias("doc_id"), *counts, F.arrays_overlap("broken", base).alias("base_failed"),
                        (F.size("broken") == 0).alias("kept"), "broken")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for five positives of every hundredth vector."""
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("negative").alias("negative_id"), "positive_score", "negative_score")


def repair_summary(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired turns of each conversation in ``ids``, with or without rows."""
    found = repair.summarise(repair.repair(conversations)).withColumnRenamed("conv_id", "found_id")
    wanted = ids.select("conv_id").distinct()
    joined = wanted.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    return joined.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
