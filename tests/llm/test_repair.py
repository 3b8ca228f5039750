"""Conversation repair against trying out all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from gasflow.llm import repair

SCHEMA = "audit string, conv_id long, turn long, role string, text string, place int"


def cheapest(faulty):
    """Least (cost, edits) by searching over all edits of (role, text, fault) rows."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, said, turns = heappop(heap)
        if at == len(faulty) and re.fullmatch("(s?(ua)+)?", said):
            return cost, edits, turns
        if (at, said[-1:]) in seen:
            continue
        seen.add((at, said[-1:]))
        steps = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        if at < len(faulty):
            role, text, fault = faulty[at]
            steps.append(("D", 4, 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [("K", extra, 1, role, text)] + [("R", 3 + extra, 1, r, text) for r in ("user", "assistant")]
        for edit, price, step, role, text in steps:
            now = said if role is None else said + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", now):
                heappush(heap, (cost + price, edits + edit, at + step, now, turns if role is None else (*turns, (role, text))))
    raise AssertionError


def expected(rows):
    rows = sorted(((turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faulty, seen = [], set()
    for _, role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        faulty.append((role, text, fault))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    roles = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits, said = cheapest(faulty)
    counts = [sum(row[2] == fault for row in faulty) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits), said


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(3)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Fine.", "Really?", "cut o", " \t", "", None, "Wait!\n", "ünd é.", "no end "]
    made = {}
    for k in range(150):
        made[k] = [(pick.choice([None, *range(6)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 7))]
    made[200] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(400)] + [(7, "assistant", "Turn 7.")] * 3
    return made


def test_equals_trying_out_all_edits(spark, conversations):
    rows = spark.createDataFrame([("x", k, *turn, 1) for k, turns in conversations.items() for turn in turns], SCHEMA)
    repairs = repair.find_repairs(rows)
    found = {row["conv_id"]: tuple(row)[1:] for row in repairs.collect()}
    repaired = repair.apply_repairs(rows, repairs)
    digests = {row["conv_id"]: row["repaired_sha256"] for row in repair.digests(repaired).collect()}
    said = {}
    for row in repaired.collect():
        turns = said.setdefault(row["conv_id"], [])
        assert row["place"] == len(turns)
        turns.append((row["role"], row["text"]))
    assert found.keys() == conversations.keys()
    for k, turns in conversations.items():
        want, after = expected(turns)
        assert found[k] == want, (k, turns)
        assert tuple(said.get(k, ())) == after
        assert digests.get(k) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in after).encode()).hexdigest() if after else None)


def test_empty_table(spark, conversations):
    rows = spark.createDataFrame([("x", 1, 1, "user", "Hi.", 1)], SCHEMA).where("turn > 1")
    repairs = repair.find_repairs(rows)
    assert repairs.collect() == repair.digests(repair.apply_repairs(rows, repairs)).collect() == []


def test_endings_are_shared():
    pick, endings = random.Random(1), repair.Endings()
    for _ in range(300):
        endings.cheapest("".join(pick.choice("ABCDEFGHIJKLMNOP") for _ in range(60)))
    assert len(endings.nodes) < 1000  # of 18000 endings
