"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes the result of
each one to the shared folder and hands it to the next; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm import benchmarks, language, personal, pieces, simhash
from segue.llm.tables import read, stored


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and name the main language where it is missing.

    Where no document has a language, none can be learned: it stays null then.
    """
    found = language.identify(docs.where(F.col("text").rlike(r"\p{L}")), language.fit(docs))
    main = F.try_element_at("languages", F.lit(1))["lang"]
    return found.withColumn("lang", F.coalesce("lang", main)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by id and text, so different texts with the same id, or without one, all
    stay.  A row without an id stays only if no row of its group has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    rows = docs.withColumn("row", row)
    groups = simhash.near_duplicates(rows, shingle_words=3, radius=2, id_col="row")
    first = groups.select(F.col("component").alias("row")).distinct()
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, with or without an id."""
    rows = docs.withColumn("digest", F.md5("text"))
    found = benchmarks.find_passages(rows, read(spark, data_dir, "benchmark"), id_col="digest")
    return rows.join(found.select(F.col("id").alias("digest")).distinct(), "digest", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place, and count the characters anew."""
    hidden = personal.redact(personal.find_personal(docs, personal.fit_shapes(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two different piece encodings of each document, in place of its text."""
    return pieces.sample_encodings(docs, k=2, model=pieces.model_bytes()).drop("text")


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data removal", hide_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
