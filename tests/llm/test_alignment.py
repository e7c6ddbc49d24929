"""Tokenizer alignment against both tokenizers' own libraries, over made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.jobs import BYTE_LEVEL, PIECES

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in (BYTE_LEVEL, PIECES)]


@pytest.fixture(scope="module")
def texts():
    """Made up: many scripts, control characters, strings of special tokens, odd gaps, and a very long text."""
    rng = random.Random(5)
    words = ["the", "unbelievable", "naïve", "Straße", "日本語", "x1", "3.14", "don't", "🙂", "\t", "  ", "\n\n", "-", "ﬁne", "Ω", "\x00", "\x85", "é"]
    out = [None, "", " ", "a", "<|endoftext|> and <s>", "has ▁ inside", "\x07<0x41>", " " * 3000 + "x", "x" + "\n" * 2000, "a " * 3000]
    out += [rng.choice(["", " "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*out, *out[10:15], " ".join(rng.choices(words, k=40_000))]


def expected(texts):
    """Groups and pairs from byte offsets of all tokens."""
    one, other = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    one.encode_special_tokens = True
    aligned = []
    for text in texts:
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, other.encode(text or "")
        a_bytes = [alignment._aligner(*PATHS).one.tokens[i] for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(other.id_to_piece, b), strict=True)]
        if not text or b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
            aligned.append(None)
            continue
        ends = []
        for parts in (a_bytes, b_bytes):
            at, found = 0, {}
            for i, part in enumerate(parts):
                at += len(part)
                found[at] = i + 1
            ends.append(found)
        groups, pairs, i, k = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            j, m = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])))
            pairs.append((a[j - 1], b[m - 1]))
            i, k = j, m
        aligned.append((len(a), len(b), ";".join(groups), pairs))
    counts = Counter(p for found in aligned if found for p in found[3])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [
        (len_a, len_b, len(pairs), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs), hashlib.sha256(groups.encode()).hexdigest())
        if found else (0, 0, 0, 0, 0, 0, "")
        for found in aligned for len_a, len_b, groups, pairs in [found or (0, 0, "", [])]
    ]


@pytest.mark.parametrize("frequent", [0, 10, 1 << 16])
def test_groups_and_counts(spark, texts, frequent):
    """Also with few or no pairs counted where the texts are."""
    docs = spark.createDataFrame([(i, t, "p", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs, *PATHS, frequent=frequent).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_no_texts_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert alignment.align(spark.createDataFrame([], schema), *PATHS).count() == 0
    rows = alignment.align(spark.createDataFrame([(None, "one"), (None, "one"), (1, "one"), (1, "two")], schema), *PATHS).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows) == [(0, 3), (0, 3), (1, 1), (1, 3)]


def test_words_met_before_are_not_cut_again(monkeypatch):
    aligner = alignment.Aligner(*PATHS)
    first = aligner("one word, another word")
    monkeypatch.setattr(aligner, "one", None)
    again = aligner("one word, another word")
    assert first[:3] == again[:3] and first[3].tolist() == again[3].tolist()


def test_a_changed_word_leaves_the_others_known():
    aligner = alignment.Aligner(*PATHS)
    assert aligner("first has▁inside second last") is None
    assert aligner("first second last")[:3] == alignment.Aligner(*PATHS)("first second last")[:3]
