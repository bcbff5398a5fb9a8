"""Operators on texts against brute force, round trips and hand-made rows.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from segue.llm import benchmarks, chat, language, neighbours, personal, pieces, queries, simhash, toxicity, urls, warc
from segue.llm.components import connected_components

WORDS = "ant bee cat dog elk fox gnu hen ibis jay kite lark mole newt owl pig quail rat seal toad".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, fp string")


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for node, component in found:
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130))]


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rows = [(i, prose(i % 40, 60) + (" extra" if i % 3 == 0 else "")) for i in range(90)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one word"), (90, rows[5][1])]
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    got = {r.id: (r.fp, r.component) for r in simhash.near_duplicates(docs(spark, rows), 3, 2).collect()}
    own = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in rows}
    label = {i: i for i in own}
    for _ in own:
        for a in own:
            label[a] = min(label[b] for b in own if bin((own[a] ^ own[b]) & (1 << 64) - 1).count("1") <= 2)
    for _ in own:
        label = {a: label[label[a]] for a in own}
    assert {i: f for i, (f, _) in got.items()} == own
    assert {i: c for i, (_, c) in got.items()} == label and label[202] == 200


def test_languages_leave_other_columns_in_spark(spark):
    found = language.identify(docs(spark, [(1, "owl")]), language.LanguageModel([], np.zeros((0, language.BUCKETS), np.int64)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_language_of_mixed_and_empty_texts(spark):
    rows = [(i, prose(i, 80), "en") for i in range(9)] + [(20 + i, prose(i, 80)[::-1], "ne") for i in range(9)]
    model = language.fit(spark.createDataFrame(rows + [(50, None, "en"), (51, "x", None)], "doc_id long, text string, lang string"))
    assert [name for name, _ in model.proportions(prose(77, 50))] == ["en"]
    mixed = dict(model.proportions(prose(5, 60) + " " + prose(6, 60)[::-1]))
    assert set(mixed) == {"en", "ne"} and abs(mixed["en"] - 0.5) < 0.1
    found = language.identify(docs(spark, [(1, None), (2, "12 !"), (3, "owl")]), model).orderBy("doc_id").collect()
    assert [len(r.languages) for r in found][:2] == [0, 0] and found[2].fp == "other"


def test_language_counts_are_handed_on_in_parts(spark, monkeypatch):
    rows = spark.createDataFrame([(prose(i, 20), f"l{i % 7}") for i in range(40)], "text string, lang string").coalesce(1)
    whole = language.fit(rows)
    monkeypatch.setattr(language, "COUNTED_AT_ONCE", 2)
    parts = language.fit(rows)
    assert parts.languages == whole.languages and np.array_equal(parts.rows, whole.rows)


def test_benchmark_passages_with_replaced_words(spark):
    items = [(1, prose(1000, 40)), (2, prose(2000, 12)), (None, "a b c d e f"), (3, "short one"), (1, prose(1000, 40))]
    leak = prose(1000, 40).split()
    leak[4::8] = ["zebra"] * len(leak[4::8])
    rows = [(1, prose(5, 300)), (2, prose(6, 50) + ", " + " ".join(leak).upper() + "."), (3, prose(2000, 12)), (4, None), (5, ""),
            (6, " ".join(leak[:10])), (3, prose(2000, 12))]
    found = benchmarks.find_passages(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.id, r.item) for r in found.collect()) == [(2, 1), (3, 2)]


def test_personal_data_is_labelled_alike(spark):
    card, other = "4111111111111111", "5500005555555559"
    text = f"Pay with {card} {other} or {card}; a@b.example.com, 10.0.0.1, +1 (017) 555-7713."
    rows = docs(spark, [(1, text), (2, None), (3, ""), (4, "1" * 5000 + ".")])
    found = {r.doc_id: r.spans for r in personal.find_personal(rows, personal.fit_shapes(rows)).collect()}
    assert [(s.kind, text[s.start:s.end], s.base) for s in found[1]] == [
        ("card", card, False), ("card", other, False), ("card", card, True), ("email", "a@b.example.com", True),
        ("ip", "10.0.0.1", True), ("phone", "+1 (017) 555-7713", True)]
    assert found[2] == found[3] == found[4] == []


def test_one_certain_mention_labels_numbers_of_any_shape(spark):
    text = "Call +1 415 555 0123, or 14155550123 or 14155550123 or 415-555-0123 but 10001-7 at 10.0.0.17"
    others = [(i, f"Parts {20000000000 + 7 * i} and {200 + i}-{300 + i}-{4000 + i} are here") for i in range(2, 90)]
    shapes = personal.fit_shapes(docs(spark, [(1, text), *others]))
    assert max(shapes["11"][3], shapes["10-"][3]) == -personal.SHAPE
    spans = personal.find_personal(docs(spark, [(1, text)]), shapes).first().spans
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("phone", "+1 415 555 0123"), ("phone", "14155550123"), ("phone", "14155550123"), ("phone", "415-555-0123"), ("ip", "10.0.0.17")]


@pytest.mark.parametrize("text, hidden", [
    ("4111111111111111 5500005555555559, thanks", "<card> <card>, thanks"),
    ("4111 1111 1111 1111 5500 0055 5555 5559; \"5500005555555559\"", "<card> <card>; \"<card>\""),
    ("+1 415 555 0123, tel:4155550123; \"14155550123\" (415) 555-0123, 20 415 555 0123.",
     "<phone>, tel:<phone>; \"<phone>\" (<phone>, 20 <phone>."),
    ("+49 171 5557713 or 0171 5557713, 0171-5557713 and 0171 555 77 13", "<phone> or <phone>, <phone> and <phone>"),
    ("+1 415 555 0123: 212 555 0123, but 12 345 678, 2024-05-17 and a4155550123", "<phone>: <phone>, but 12 345 678, 2024-05-17 and a4155550123"),
])
def test_numbers_are_found_between_any_signs(spark, text, hidden):
    shapes = {f"{n}{signs}": [-personal.SHAPE] * 4 for n in range(21) for signs in ("", " ", "-", " -")}
    rows = docs(spark, [(1, text)])
    assert personal.redact(personal.find_personal(rows, shapes)).first().text == hidden


def test_sampled_encodings_are_distinct_and_weighted():
    model = pieces.model_bytes()
    lattices = pieces.Lattices(model)
    n, text = 4000, "internationally"
    found = pieces.segmentations(lattices, [text] * n, [pieces._row_seed(i, 1) for i in range(n)], 3)
    assert all(len({tuple(s["ids"]) for s in row}) == 3 for row in found)
    first = Counter(tuple(row[0]["ids"]) for row in found)
    log_p = {tuple(s["ids"]): s["log_prob"] for row in found for s in row}
    best = max(log_p, key=log_p.get)
    assert abs(first[best] / n - math.exp(log_p[best])) < 0.04
    assert abs(np.mean([sum(math.exp(s["log_prob"]) / s["inclusion"] for s in row) for row in found]) - 1) < 0.05


def test_runs_of_spaces_have_all_their_segmentations():
    lattices = pieces.Lattices(pieces.model_bytes())
    sp = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())

    def cuts(text):
        ends = [n for n in range(1, len(text) + 1) if sp.piece_to_id(text[:n]) != sp.unk_id()]
        return [(sp.piece_to_id(text[:n]), *rest) for n in ends for rest in cuts(text[n:])] if text else [()]

    [found] = pieces.segmentations(lattices, ["if   x:"], [3], 500)
    assert sorted(tuple(s["ids"].tolist()) for s in found) == sorted(cuts("▁if▁▁▁x:"))
    weight = {ids: math.exp(sum(lattices.scores[list(ids)])) for ids in cuts("▁if▁▁▁x:")}
    assert all(math.isclose(math.exp(s["log_prob"]), weight[tuple(s["ids"].tolist())] / sum(weight.values()), rel_tol=1e-3) for s in found)
    [indented] = pieces.segmentations(lattices, ["a\n" + " " * 16 + "b"], [3], 1)
    assert len(indented[0]["ids"]) < 8


def test_cutting_long_words_keeps_the_probabilities():
    cut, whole = (pieces.Lattices(pieces.model_bytes()) for _ in range(2))
    word = "".join(random.Random(5).choices("etaoinqxz", k=300))
    assert len(cut.parts(" " + word)) > 5 and "".join(cut.parts(" " + word)) == " " + word
    [node] = whole.starts([" " + word])
    for path in pieces.segmentations(cut, [word], [8], 5)[0]:
        edge, log_p = int(node), 0.0
        for piece in path["ids"].tolist():
            while whole.piece[edge] != piece:  # a node's edges follow each other
                assert whole.upto[edge] < 2
                edge += 1
            log_p += float(whole.log_p[edge])
            edge = int(whole.end[edge])
        assert edge == -1 and path["log_prob"] == pytest.approx(log_p, abs=1e-3)


@pytest.mark.parametrize("text", ["", " ", "  a", "a  b\n\n c", "\n", "naïve 東京 ▁ \t\0 x", "\U0001f600 ok", "1, 2.", "plain words here"])
def test_paths_read_like_the_model_decodes_them(text):
    lattices = pieces.Lattices(pieces.model_bytes())
    for path in pieces.segmentations(lattices, [text], [4], 3)[0]:
        assert lattices.read(path["ids"].tolist()) == lattices.decode(path["ids"].tolist()) == text


def test_a_megabyte_of_letters_is_encoded_whole():
    lattices = pieces.Lattices(pieces.model_bytes())
    text = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=1 << 20))
    [found] = pieces.segmentations(lattices, [text], [1], 2)
    assert [lattices.decode(x["ids"].tolist()) == text for x in found] == [True, True]
    assert found[0]["ids"].tolist() != found[1]["ids"].tolist()


def test_encodings_decode_to_the_text(spark):
    texts = [None, "", " ", "    ", "  a" + " " * 40 + "b  \n" + " " * 16 + "c", " two  spaces\n\n", "▁ sign, 一 \U0001f600\x00", prose(1, 500), "x" * 5000]
    model = pieces.model_bytes()
    found = pieces.sample_encodings(docs(spark, list(enumerate(texts))), 2, model)
    back = pieces.decode(found.selectExpr("doc_id", "inline(samples)"), model).collect()
    assert {r.doc_id for r in back} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in back)


def test_document_encodings_are_read_back(spark, tmp_path):
    texts = [None, "", "  an owl\n", prose(1, 50)]
    docs(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.round_trip for r in queries.document_encodings(spark, str(tmp_path)).collect()] == [True] * 4


def test_neighbours_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    rows = np.random.default_rng(1).normal(size=(90, 8)).round(1)
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(100, rows[3].tolist()), (101, None), (102, [0.0] * 8), (103, [math.nan] * 8)]
    from pyspark.sql import functions as F
    found = neighbours.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5)
    got = {}
    for r in found.orderBy("query", "rank").collect():
        got.setdefault(r["query"], []).append(r.id)
    usable = {i: np.array(v) for i, v in data[:91]}
    assert got == {q: sorted((i for i in usable if i != q), key=lambda i: (-float((usable[i] * usable[q]).sum()), i))[:5]
                   for q in usable if q % 20 == 0}


def test_toxic_sentences_are_found_from_document_labels(spark):
    rows = [(i, ". ".join(prose(i * 9 + j, 8) + (" vile" if i % 4 == 0 and j == 2 else "") for j in range(5))) for i in range(160)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(130, None)], "doc_id long, toxic int")
    found = toxicity.score_documents(docs(spark, rows + [(999, None), (998, "")]), toxicity.fit(docs(spark, rows), labels)).collect()
    for r in found:
        assert (r.score >= 0.7) == (r.doc_id < 900 and r.doc_id % 4 == 0)
        assert all("vile" in r.text[s.start:s.end] for s in r.offending)


def test_toxicity_sample_has_only_documents_at_hand(spark, monkeypatch):
    texts = docs(spark, [(i, f"text {i}") for i in range(0, 900, 3)] + [(1, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)], "doc_id long, toxic int")
    sizes = []
    monkeypatch.setattr(toxicity, "_train", lambda kept, rows: sizes.append(rows.num_rows))
    toxicity.fit(texts, labels, sample_docs=200)
    toxicity.fit(texts, labels, sample_docs=2000)
    assert sizes == [200, 300]


def test_blocks_reach_aliases_and_allows_win(spark):
    rules = [urls.Rule("allow", "ok.com", "/"), urls.Rule("block", "bad.net", "/")]
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.org/x", link.format("http://bad.net/1")), (2, "http://c.org", '<meta http-equiv=refresh content="0; url=//A.org/x#f">'),
             (3, "http://e.org/", link.format("http://ok.com/") + link.format("http://bad.net/2")), (4, None, None), (5, "http://sub.ok.com/", None)]
    found = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow", "allow"] and found[4].rule == "ok.com/"


def test_relative_links_lead_to_the_page_they_name(spark):
    links = {"../c?q=../z": "a.org/x/c?q=../z", "./d/./e": "a.org/x/y/d/e", "..": "a.org/x/", "../../../../f/.": "a.org/f/", "?x=1": "a.org/x/y/p.html?x=1",
             "/g/../h": "a.org/h", "http://B.org/i/../j..k/": "b.org/j..k/", "l": "a.org/x/y/l"}
    pages = [(i, "http://a.org/x/y/p.html?old=1", f'<link rel="canonical" href="{link}">') for i, link in enumerate([*links, "#top"])]
    found = urls.alias_edges(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(map(tuple, found)) == sorted(("a.org/x/y/p.html?old=1", to) for to in links.values())
    rules = [urls.Rule("block", "a.org", "/bad")]
    pages = [(1, "http://b.org/x/new", '<link rel="canonical" href="../old">'), (2, "http://b.org/old", '<meta http-equiv=refresh content="0; url=?x=1">'),
             (3, "http://b.org/old?x=1", '<link rel="canonical" href="http://a.org/bad">')]
    judged = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.verdict for r in judged.collect()} == {"block"}


def test_archives_keep_every_payload(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    long = "WARC/1.1\r\n\r\né" * 200
    pages = [(1, "http://a.org/ x\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", prose(1, 900))]
    folder = warc.new_folder(spark, "test-warc")
    members = warc.normalise(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), folder)
    found = {r.id: r for r in warc.read_records(members).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].payload == (None if i == 1 else data)
    assert (found[1].record_type, found[1].refers_to) == ("revisit", 2)


@pytest.mark.parametrize("size", [40, 8192])
def test_conversations_survive_merging(spark, size):
    tricky = "\\### Assistant: </turn> ok\\"
    talks = {1: [("user", "hi"), ("assistant", tricky)], 2: [("user", "hi"), ("assistant", tricky), ("user", "more")], 3: [("user", "hi"), ("a: b", "")],
             4: [("", ""), ("assistant", "</turn>\n")]}
    rows = [(c, t, role or None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    ranks = chat.vocabulary()
    sequences = chat.build_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks, size)
    found = {r.conv_id: r for r in chat.read_conversations(sequences, ranks).collect()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in found.items()} == talks
    assert all(found[c].loss_text == "".join(x for role, x in t if role == "assistant") for c, t in talks.items())


def test_short_benchmark_items(spark):
    """Items of two to eight words, whole and with any one word replaced, against a comparison at every place."""
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(300)]
    items = {n: rng.sample(vocabulary, size) for n, size in enumerate([1, 2, 3, 4, 5, 5, 6, 6, 7, 8])}
    texts = []
    for words in items.values():
        for at in range(-1, len(words)):
            passage = [("other" if i == at else w) for i, w in enumerate(words)]
            texts.append(rng.choices(vocabulary[:40], k=4) + passage + rng.choices(vocabulary[:40], k=rng.choice([0, 5])))

    def holds(text, words):
        places = range(1 - len(words), len(text))
        return len(words) > 1 and any(sum(0 <= p + i < len(text) and text[p + i] == w for i, w in enumerate(words)) >= 0.8 * len(words)
                                      for p in places)

    rows = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    expected = {(d, n) for d, text in enumerate(texts) for n, words in items.items() if holds(text, words)}
    assert {(r.id, r.item) for r in benchmarks.find_passages(rows, table).collect()} == expected
