"""Repair of conversations against a search over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from segue.llm import repair

PROPER = re.compile(r"(s?(ua)+)?")


def brute_force(rows):
    """(cost, audit, result) of the cheapest edits, found by trying all short enough ones."""
    best = 4 * len(rows), "D" * len(rows), []  # all deleted

    def walk(i, cost, audit, roles, result, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and PROPER.fullmatch(roles) and (cost, audit) < best[:2]:
            best = cost, audit, result
        if inserted < 3:
            for role in ("user", "assistant"):
                walk(i, cost + 3, audit + "I", roles + role[0], [*result, f"{role}:"], inserted + 1)
        if i < len(rows):
            role, text = rows[i]
            blank = not text.strip(" \t\n\v\f\r")
            extra = 0 if text.rstrip(" \t\n\v\f\r")[-1:] in (".", "!", "?") else 3
            walk(i + 1, cost + 4, audit + "D", roles, result, inserted)
            if not blank and (role, text) not in rows[:i]:
                walk(i + 1, cost + extra, audit + "K", roles + role[:1], [*result, f"{role}:{text}"], inserted)
                for new in ("user", "assistant"):
                    walk(i + 1, cost + extra + 3, audit + "R", roles + new[0], [*result, f"{new}:{text}"], inserted)

    walk(0, 0, "", "", [], 0)
    return best


@pytest.mark.parametrize("part_rows", [1, 3, 256])
def test_cheapest_edits(monkeypatch, part_rows):
    rng = random.Random(5)
    talks = {n: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Hi.", "Yes!", "No", " \n", f"{n}?", "Why. "]))
                 for _ in range(rng.randrange(1, 5))] for n in range(100)}
    monkeypatch.setattr(repair, "PART_ROWS", part_rows)
    for rows in talks.values():
        seen, input_rows = set(), []
        for role, text in rows:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            input_rows.append({"role": role, "text": text, "fault": fault, "turn": None})
        edits = list(repair._edits(iter(input_rows)))
        cost, audit, result = brute_force(rows)
        assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits)) == (cost, audit), rows
        assert [f"{e['role']}:{e['text']}" for e in edits if e["edit"] != "D"] == result


def test_long_conversation_in_parts(monkeypatch):
    """Parts give the same edits as one agenda over all rows, and are given out before the end."""
    rng = random.Random(2)
    rows = [{"role": rng.choice(["user", "assistant"]), "text": f"{n}.", "fault": rng.choice([None, None, None, "truncated", "blank"]), "turn": n}
            for n in range(700)]
    whole = {}
    for size in (7, 100, 1000):
        monkeypatch.setattr(repair, "PART_ROWS", size)
        whole[size] = [(e["edit"], e["role"], e["text"]) for e in repair._edits(iter(rows))]
    assert whole[7] == whole[100] == whole[1000]
    monkeypatch.setattr(repair, "PART_ROWS", 7)
    endless = ({"role": "ua"[n % 2], "text": "x.", "fault": None, "turn": n} for n in range(10 ** 9))
    edits = repair._edits(endless)
    assert [next(edits)["edit"] for _ in range(1000)] == ["K"] * 1000


def test_summary(spark):
    talk = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hello"),
            (2, None, None, None), (None, 3, "user", "Still there?"), (3, 0, "user", "long. " * 300_000)]
    rows = spark.createDataFrame([(*r, 0, "x") for r in talk], "conv_id long, turn long, role string, text string, step int, edit string")
    found = {r.conv_id: r for r in repair.summarise(repair.repair(rows)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1])[1:] == (2, 0, 1, 1, 1, 7, "KKDK", digest("system:Be kind.\nuser:Hello?\nassistant:Hello"))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Still there?\nassistant:"))
    assert found[3].audit == "KI" and found[3].repaired_sha256 == digest("user:" + "long. " * 300_000 + "\nassistant:")
    assert repair.summarise(repair.repair(rows.where(F.lit(False)))).collect() == []
