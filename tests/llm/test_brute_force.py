"""Operators on texts against plain, slow versions of what they compute, and texts of several megabytes.

All texts, links, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
import xxhash

from segue.llm import benchmarks, chat, language, personal, quality, simhash, toxicity, urls

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def test_prefix_trees_hold_shared_turns_once(spark):
    rng = random.Random(1)
    talks = {c: [(("user", "assistant")[t % 2], rng.choice(["yes", "no thanks", ""])) for t in range(rng.randint(1, 6))] for c in range(120)}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    ranks = chat.vocabulary()
    encode = chat._tokenizer(ranks).encode_ordinary
    seen = []
    for row in chat.build_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks).collect():
        beginnings = {tuple(talks[c.conv_id][:n]) for c in row.conversations for n in range(1, len(talks[c.conv_id]) + 1)}
        assert len(row.turns) == len(beginnings)
        assert [t.start for t in row.turns] == [0, *(t.end for t in row.turns[:-1])] and row.turns[-1].end == len(row.tokens)
        for conversation in row.conversations:
            path, node = [], conversation.last_turn
            while node >= 0:
                path.insert(0, row.turns[node])
                node = row.turns[node].parent
            tokens = []
            for (role, text), turn in zip(talks[conversation.conv_id], path, strict=True):
                assert [i for a in turn.attends for i in range(a.start, a.end)] == tokens
                tokens += range(turn.start, turn.end)
                parts = [encode(f"### {role}: "), encode(text), encode("</turn>\n")]
                assert row.tokens[turn.start:turn.end] == sum(parts, [])
                learned = parts[1] if role == "assistant" else []
                assert row.tokens[turn.loss_start:turn.loss_end] == learned
            assert [row.positions[i] for i in tokens] == [*range(len(tokens))]
            seen.append(conversation.conv_id)
    assert sorted(seen) == sorted(talks)


def test_fingerprints_equal_a_vote_for_each_bit():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices("aAbÉ \x1f \t\n\v", k=rng.choice([0, 3, 30, 200])))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == wanted


def test_personal_patterns_equal_plain_expressions():
    def checked(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng, hits = random.Random(3), dict.fromkeys(KINDS, 0)
    for signs in ["0123456789", "0011223456789 -", "12.", "+1234567890123456(", "a@.-", "a1@. +-(2)é٣"] * 3000:
        text = "".join(rng.choices(signs, k=rng.randint(0, 40)))
        wanted = sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(KINDS.items())
                        for m in re.finditer(pattern, text) if checked(kind, m[0]))
        assert personal.base_spans(text) == wanted, text
        for _, k, _ in wanted:
            hits[personal.KINDS[k]] += 1
    assert min(hits.values()) > 50


def test_toxicity_is_the_chance_of_one_toxic_sentence():
    rng = random.Random(4)
    words = ["mild", "calm", "vile", "foul", "grim"]
    model = toxicity.SentenceModel(-3.0, {f: rng.uniform(-1, 2) for w in words for f in toxicity.features(w)})
    for _ in range(200):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", ". ", "! ", "\n"]) for _ in range(rng.randint(0, 25)))
        assert model.score(text) == pytest.approx(1 - math.prod(1 - p for *_, p in model.sentences(text)), abs=1e-9)


def test_mixtures_equal_a_search_over_all_proportions():
    rng = np.random.default_rng(5)
    names = ["first", "second"]
    texts = ["".join(rng.choice(list(letters), 400)) for letters in ("abcdefgh ", "efghijkl ")]
    counts = np.array([np.bincount(language.trigrams(t), minlength=language.BUCKETS) for t in texts])
    model = language.LanguageModel(names, counts)
    for size in (60, 150, 300):
        text = texts[0][:size] + " " + texts[1][:200]
        like = model.rows[language.trigrams(text)].astype(float)
        shares = np.linspace(0.001, 0.999, 999)
        best = shares[np.argmax([np.log(like @ [p, 1 - p]).sum() for p in shares])]
        assert dict(model.proportions(text))["first"] == pytest.approx(best, abs=0.01)


def test_long_benchmark_items_equal_a_comparison_at_every_place(spark):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(400)]
    items = [rng.sample(vocabulary, size) for size in (9, 14, 20, 26, 45)]
    texts = []
    for words in items:
        for share in (0.1, 0.15, 0.2, 0.25, 0.3) * 3:
            changed = set(rng.sample(range(len(words)), int(share * len(words))))
            passage = [("other" if i in changed else w) for i, w in enumerate(words)]
            cut = rng.choice([0, 0, len(words) // 3])
            texts.append(rng.choices(vocabulary, k=rng.choice([0, 6])) + passage[cut:] + rng.choices(vocabulary, k=rng.choice([0, 6])))

    def holds(text, words):
        need = min(20, len(words))
        for place in range(1 - len(words), len(text)):
            equal = [0 <= place + i < len(text) and text[place + i] == w for i, w in enumerate(words)]
            if any(sum(equal[i:i + need]) >= 0.8 * need for i in range(len(words) - need + 1)):
                return True
        return False

    expected = {(d, n) for d, text in enumerate(texts) for n, words in enumerate(items) if holds(text, words)}
    found = benchmarks.find_passages(spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string"),
                                     spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)], "item_id long, text string"))
    assert 20 < len(expected) < len(texts) and {(r.id, r.item) for r in found.collect()} == expected


def test_verdicts_follow_random_links(spark):
    rng = random.Random(7)
    sites = ["ok.com", "bad.net", *(f"s{n}.org" for n in range(60))]
    links = {n: rng.choice(sites[:2] * 5 + sites) for n in range(60) if n % 3}
    group = {s: {s} for s in sites}
    for n, to in links.items():
        merged = group[f"s{n}.org"] | group[to]
        group |= dict.fromkeys(merged, merged)
    pages = [(n, f"http://s{n}.org/", f'<link rel="canonical" href="http://{links[n]}/">' if n in links else None) for n in range(60)]
    rules = [urls.Rule("allow", "ok.com", "/"), urls.Rule("block", "bad.net", "/"), urls.Rule("allow", "s3.org", "/")]
    judged = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    for r in judged:
        near = group[f"s{r.page_id}.org"]
        assert r.verdict == ("block" if "bad.net" in near and not near & {"ok.com", "s3.org"} else "allow")
    assert {r.verdict for r in judged} == {"allow", "block"}


def test_texts_of_several_megabytes(spark):
    """What lies at the very end of a long text counts like anything else."""
    rng = random.Random(9)
    item = "one two three four five six seven eight nine ten"
    text = " ".join(rng.choices(["plain", "words", "again.", "and", "more"], k=500_000)) + f" {item} mail a@b.example.com"
    rows = spark.createDataFrame([(1, text, "en"), (2, text, "en"), (3, "short", "xx")], "doc_id long, text string, lang string")
    groups = {r.id: r.component for r in simhash.near_duplicates(rows, shingle_words=3, radius=2).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}
    found = benchmarks.find_passages(rows, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.id, r.item, r.start) for r in found.collect()} == {(1, 7, 500_000), (2, 7, 500_000)}
    spans = {r.doc_id: r.spans for r in personal.find_personal(rows, personal.fit_shapes(rows)).collect()}
    assert [(s.start, s.end) for s in spans[1]] == [(len(text) - 15, len(text))]
    named = language.identify(rows, language.fit(rows)).collect()
    assert [r.languages[0].lang for r in named] == ["en", "en", "xx"]
    assert toxicity.SentenceModel(-20.0, {f: 30.0 for f in toxicity.features("mail")}).score(text) > 0.9
    assert {r.id: r.counts.n_words for r in quality.judge(rows).collect()} == {1: 500_012, 2: 500_012, 3: 1}
