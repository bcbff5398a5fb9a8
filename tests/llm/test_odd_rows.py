"""Empty tables, nulls in every column, repeated rows and clashing column names.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segue.llm import benchmarks, chat, language, neighbours, personal, pieces, simhash, toxicity, urls, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, samples int, languages int, score int, id int"
PAGES = "page_id long, url string, html string, host int, address int, sha1 int"
TALKS = "conv_id long, turn long, role string, text string, tokens int"
VECTORS = "vec_id long, embedding array<float>, size int, query int"


def judged(pages):
    return urls.judge(pages, [urls.Rule("block", "bad.net", "/")])


def archived(pages):
    folder = warc.new_folder(pages.sparkSession, "odd-warc")
    return warc.read_records(warc.normalise(warc.write_archives(pages, folder), folder))


def scored(docs):
    return toxicity.score_documents(docs, toxicity.fit(docs, docs.select("doc_id", F.lit(1).alias("toxic"))))


def talks(rows):
    return chat.read_conversations(chat.build_sequences(rows, chat.vocabulary()), chat.vocabulary())


ON_DOCS = {
    "language": lambda d: language.identify(d, language.fit(d)),
    "copies": simhash.near_duplicates,
    "personal": lambda d: personal.redact(personal.find_personal(d, personal.fit_shapes(d))),
    "pieces": lambda d: pieces.sample_encodings(d, 2, pieces.model_bytes()),
    "toxicity": scored,
}


@pytest.mark.parametrize("name", ON_DOCS)
def test_every_document_row_comes_out_once(spark, name):
    assert ON_DOCS[name](spark.createDataFrame([], DOCS)).collect() == []
    row = (1, "An owl. A fox", "en", "web", 13, "x", 1, 1, 1, 1)
    nothing = (None,) * 10
    rows = spark.createDataFrame([row, row, nothing, nothing, (None, "An owl", *row[2:]), (2, None, *nothing[2:])], DOCS)
    assert ON_DOCS[name](rows).count() == 6


def test_benchmarks_without_rows_or_ids(spark):
    empty, row = spark.createDataFrame([], DOCS), (1, "a b c d e f g h", *(None,) * 8)
    docs = spark.createDataFrame([row, row, (None, *row[1:]), (None,) * 10], DOCS)
    items = spark.createDataFrame([(7, row[1], 1), (7, row[1], 2), (None, None, None)], "item_id long, text string, id int")
    assert benchmarks.find_passages(empty, items).count() == benchmarks.find_passages(docs, items.limit(0)).count() == 0
    assert [(r.id, r.item) for r in benchmarks.find_passages(docs, items).collect()] == [(1, 7)]


def test_pages_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], PAGES)
    assert judged(empty).count() == archived(empty).count() == 0
    long, other = "owl" * 500, "fox" * 500
    rows = [(5, "http://a.org", long, 1, 1, 1), (5, "http://a.org", other, 1, 1, 1), (9, "u", long, 1, 1, 1), (8, "u", other, 1, 1, 1), (None,) * 6]
    pages = spark.createDataFrame(rows, PAGES)
    assert judged(pages).count() == 5
    found = sorted(((r.id or 0, r.payload_digest, r.refers_to) for r in archived(pages).collect()), key=str)
    digests = {html: hashlib.sha1((html or "").encode()).hexdigest() for _, _, html, *_ in rows}
    assert found == sorted([(5, digests[long], 9), (5, digests[other], 8), (9, digests[long], None), (8, digests[other], None),
                            (0, digests[None], None)], key=str)


def test_conversations_without_rows_or_ids(spark):
    assert talks(spark.createDataFrame([], TALKS)).count() == 0
    found = talks(spark.createDataFrame([(None,) * 5, (1, 0, "user", "hi", 3), (1, 0, "user", "hi", 3)], TALKS)).orderBy("conv_id").collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [(None, [("", "")]), (1, [("user", "hi")] * 2)]


def test_vectors_without_rows_or_ids(spark):
    def search(rows):
        return [tuple(r) for r in neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0, 3).collect()]

    assert search([]) == search([(2, [1.0], 1, 1)]) == []
    rows = [(None, [1.0, 0.0], 1, 1), (2, [1.0, 0.0], 1, 1), (2, [1.0, 0.0], 1, 1), (3, [2.0, 1.0], 1, 1), (5, [1.0, None], 1, 1), (7, [1.0], 1, 1)]
    assert search(rows) == [(2, 1, 3, 2.0)]


def test_very_long_numbers_are_checked():
    assert personal.base_spans("0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1") == [(0, 1, 5006)]


def test_documents_stay_without_any_language(spark):
    rows = [(1, "An owl", None), (2, "12 34", None), (3, "ਉੱਲੂ", None), (4, None, None), (5, "", None)]
    found = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(map(tuple, found.collect())) == [rows[0], rows[2]]


def test_copies_are_told_by_text_and_not_by_id(spark):
    owl, fox, elk = ("an old owl sat in the oak", "a red fox ran over the hill", "two elks swim through a cold lake")
    rows = [(1, owl), (1, fox), (1, owl), (7, fox), (None, owl), (None, elk), (None, elk), (None, "")]
    found = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, owl), (1, fox), (None, elk), (None, "")], key=str)


def test_benchmark_passages_go_from_rows_without_id(spark, tmp_path):
    item = "which planet of the sun is the largest one of all"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"Tell me {item}"), (None, "an owl sat in the oak"), (3, item), (3, "a fox ran over the hill"), (4, None)]
    found = corpus_pipeline.drop_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    prose = "the quick brown fox jumps over a lazy dog while {} owls watch from the old oak tree near river {} in winter"
    texts = [prose.format(a, b) for a, b in (("seven", "Tay"), ("nine", "Po"))] + ["A leaked question: which planet of the sun is the largest one of all", None, "", "12 34"]
    rows = [(i, t, "en" if i else None, "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], (50, texts[0], "en", None, 1), (60, "Write to owl@example.com about the very old oak tree", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, table in {"documents": spark.createDataFrame(rows, schema), "empty/documents": spark.createDataFrame([], schema),
                        "benchmark": spark.createDataFrame([(1, "Which planet of the sun is the largest one of all?")], "item_id long, text string")}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{tmp_path}/empty/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    back = pieces.decode(found.select("doc_id", F.col("samples")[0]["ids"].alias("ids")), pieces.model_bytes()).collect()
    assert {r.doc_id: r.text for r in back} == {0: texts[0], 1: texts[1], 60: "Write to <email> about the very old oak tree"} and len(back) == 3
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
