"""Repeated byte strings against brute force, on texts that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplens.llm import suffixes

SCHEMA = "doc_id long, text string, key string, anchor int"


def repeats(strings, length):
    counts = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
    return [[i for i in range(len(s) - length + 1) if counts[s[i : i + length]] > 1] for s in strings]


def test_sorted_suffixes_find_all_repeats():
    """Strings of few letters, whose repeats count where they lie equally far from the anchor."""
    rng = random.Random(7)
    for _ in range(300):
        letters = rng.choice(["a", "ab", "abcd", "abcdefghijklmnop"])
        strings = ["".join(rng.choices(letters, k=rng.randint(1, 20))).encode() for _ in range(rng.randint(1, 8))]
        anchors = [rng.randint(0, len(s) - 1) for s in strings]
        length = rng.randint(1, 6)
        counts = Counter((i - at, s[i : i + length]) for s, at in zip(strings, anchors, strict=True) for i in range(len(s) - length + 1))
        want = {(n, i) for n, (s, at) in enumerate(zip(strings, anchors, strict=True)) for i in range(len(s) - length + 1) if counts[i - at, s[i : i + length]] > 1}
        got = list(zip(*(x.tolist() for x in suffixes.repeated_starts(strings, anchors, length)), strict=True))
        assert len(got) == len(set(got)) and set(got) == want


@pytest.fixture(scope="module")
def texts():
    """Made up: quoted passages around the limit, copies, periodic, empty and very long texts."""
    rng = random.Random(8)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(500)]
    passages = [" ".join(rng.choices(words, k=70)) for _ in range(4)]
    out = [None, "", "short", "a" * 199, "a" * 200, "a" * 201, "xy" * 300, " " * 5000]
    for i in range(120):
        quoted = passages[i % 4].encode()[rng.randint(0, 60) :][: rng.randint(190, 290)].decode(errors="ignore")
        out.append(" ".join(rng.choices(words, k=rng.randint(0, 40))) + quoted + " ".join(rng.choices(words, k=rng.randint(0, 40))))
    return [*out, *out[8:14], " ".join(rng.choices(words, k=40_000)) + passages[0]]


@pytest.mark.parametrize("crowd", [1 << 10, 4])
def test_removed_bytes(spark, texts, crowd):
    """Also where nearly every anchor is too common for sorted suffixes."""
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in suffixes.remove_repeated_bytes(docs, crowd=crowd).collect()}
    strings = [(t or "").encode() for t in texts]
    for i, (data, starts) in enumerate(zip(strings, repeats(strings, 200), strict=True)):
        over = bytearray(len(data))
        for a in starts:
            over[a : a + 200] = b"\1" * 200
        kept = bytes(b for b, gone in zip(data, over, strict=True) if not gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), sum(over), len([p for p in bytes(over).split(b"\0") if p]))
        assert bytes(got[i].kept) == kept


def test_no_texts_and_repeated_ids(spark):
    assert suffixes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "x" * 150 + "y" * 60, "k", 1)] * 2 + [(1, "x" * 150, "k", 1)], SCHEMA)
    assert sorted((r.n_bytes, r.n_removed) for r in suffixes.remove_repeated_bytes(docs).collect()) == [(150, 0), (210, 210), (210, 210)]
