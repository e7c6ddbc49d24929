"""Conversation repair against plain string searches, on conversations that the tests make up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {"s": "", "u": "sa", "a": "u"}


def extended(best):
    """All states that inserted turns reach, each with its cheapest and then smallest string."""
    for _ in range(3):
        for state, (cost, text) in list(best.items()):
            new = (cost + 2, text + "I")
            best[NEXT[state]] = min(best.get(NEXT[state], new), new)
    return best


def audit(rows):
    """Cost and edits by strings kept whole; ``rows`` are pairs of a role's initial and a fault."""
    best = extended({"": (0, "")})
    for role, fault in rows:
        after = {}
        for state, (cost, text) in best.items():
            ways = [(state, cost + 3, "D")]
            if fault not in ("b", "d"):
                stays = cost + (fault == "t")
                ways.append((NEXT[state], stays + 2, "R"))
                if role in FOLLOWS and (state == "" and role != "a" or state != "" and state in FOLLOWS[role]):
                    ways.append((role, stays, "K"))
            for to, price, letter in ways:
                new = (price, text + letter)
                after[to] = min(after.get(to, new), new)
        best = extended(after)
    return min(best[s] for s in ("", "a") if s in best)


def expected(turns):
    """All that a conversation's report holds, from its rows."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *(" " if v is None else v for v in t[1:])))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = (" " if v is None else v for v in (role, text))
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "" if end in ".!?" else "t"
        seen.add((role, text))
        rows.append((role, text, fault))
    initials = [r[:1] for r, _, _ in rows]
    cost, edits = audit(list(zip(initials, (f for _, _, f in rows), strict=True)))
    lines, state, left = [], "", iter(rows)
    for edit in edits:
        role, text, _ = ("", "", "") if edit == "I" else next(left)
        if edit != "D":
            state = role[:1] if edit == "K" else NEXT[state]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
    numbers = {t[0] for t in turns} - {None}
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(sum(f == x for _, _, f in rows) for x in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_edits_are_the_cheapest_and_first():
    """Against a search of all edit strings in order of cost."""
    rng = random.Random(1)
    for _ in range(300):
        codes = [(rng.choice("suuaax"), rng.choice("---btd")) for _ in range(rng.randint(0, 5))]
        queue = [(0, "", 0, "")]
        while queue:
            cost, text, i, state = heapq.heappop(queue)
            if i == len(codes) and state in ("", "a"):
                break
            if not text.endswith("III"):
                heapq.heappush(queue, (cost + 2, text + "I", i, NEXT[state]))
            if i < len(codes):
                role, fault = codes[i]
                heapq.heappush(queue, (cost + 3, text + "D", i + 1, state))
                if fault not in "bd":
                    heapq.heappush(queue, (cost + 2 + (fault == "t"), text + "R", i + 1, NEXT[state]))
                    if (state, role) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                        heapq.heappush(queue, (cost + (fault == "t"), text + "K", i + 1, role))
        ways = repair.cheapest_edits("".join(r + f for r, f in codes))
        assert (cost, text) == min((c, t) for entry, to, c, t in ways if entry == 0 and to in (0, 3))


def test_order_of_edits_survives_equal_hashes(monkeypatch):
    """With hashes that always collide, histories are compared letter by letter."""
    monkeypatch.setattr(repair, "_PRIME", 1)
    repair.cheapest_edits.cache_clear()
    codes = "u-u-abatada-s-utudx-u-"
    faults = [(r, "" if f == "-" else f) for r, f in zip(codes[::2], codes[1::2], strict=True)]
    assert audit(faults) == min((c, t) for entry, to, c, t in repair.cheapest_edits(codes) if entry == 0 and to in (0, 3))
    repair.cheapest_edits.cache_clear()


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: every fault, null and repeated numbers, and one conversation longer than two stretches."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut sho", "", " \n", None, "Fine. \t", "a. b", "!"]
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", None, "tool", ""]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randint(1, 9)):
            number = None if rng.random() < 0.1 else turn * rng.choice([1, 1, 2])
            rows.append((conv, number, rng.choice(roles), rng.choice(texts), "p", "f"))
    rows += rows[:20]
    rows += [(99, i, rng.choice(roles[:11]), f"text {i}{rng.choice(['.', '', '!'])}", "p", "f") for i in range(2500)]
    return rows


def test_reports_match_plain_search(spark, conversations):
    turns = spark.createDataFrame(conversations, SCHEMA).repartition(5)
    more = turns.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id long"))
    by_id = {}
    for conv, *turn, _, _ in conversations:
        by_id.setdefault(conv, []).append(turn)
    got = repair.repair_report(turns, more).collect()
    assert len(got) == len(by_id) + 1
    for row in got:
        assert tuple(row)[1:] == (expected(by_id[row.conv_id]) if row.conv_id in by_id else (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()))


def test_no_turns_and_very_long_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty, empty).count() == 0
    long = spark.range(2).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"), F.repeat(F.lit("word. "), 200_000).alias("text"))
    assert [r.audit for r in repair.repair(long).audits.collect()] == ["KK"]
