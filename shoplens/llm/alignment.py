"""Alignment of two tokenizers' tokens: where both cut a text, and which of their tokens go together."""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.packing import GAP, LONG_GAP, SPLIT
from shoplens.llm.tables import saved

#: Pairs whose counts every task gets, the most frequent ones: 24 bytes each.  All others are joined.
FREQUENT = 1 << 16
#: Spaces between words: both tokenizers start a token there, whatever comes before.
_WORDS = re.compile(r" (?<=[^ ] )(?=\S)")
#: Words whose alignments a worker remembers, and the most characters of such a word.
_REMEMBERED = 1 << 19
_SHORT = 64
#: Texts whose pairs are summed together.
_TOGETHER = 2048


class _ByteLevel:
    """A byte-level BPE read from a tokenizers file, with the bytes of each id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Such files show printable Latin-1 bytes as themselves and the others as characters from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
        as_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(as_byte.__getitem__, token)): id_ for token, id_ in vocabulary.items()}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda r: r[1])]
        self.cut = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.whole = tiktoken.Encoding("gaps", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, text: str) -> list[int]:
        """Ids of a text; very long white space is cut out first, but for its last character, as the pattern does."""
        if len(text) < LONG_GAP:
            return self.cut(text)
        ids, at = [], 0
        for gap in re.finditer(f"{GAP}{{{LONG_GAP},}}", text):
            end = gap.end() - (gap.end() < len(text))
            ids += self.cut(text[at : gap.start()]) + self.whole(text[gap.start() : end])
            at = end
        return ids + self.cut(text[at:])


class _Pieces:
    """A sentencepiece model, which puts a space before each text, with the bytes of each id."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = list(map(model.id_to_piece, range(len(model))))
        self.tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        #: Whether every space after another character begins a token.
        self.by_words = not any("▁" in p.lstrip("▁") for p in pieces)
        self.encode = model.encode

    def __call__(self, text: str) -> list[int]:
        return self.encode(text)


class Aligner:
    """Cuts texts with both tokenizers and groups the tokens between places where both cut.

    ``known`` has for each word, as ``_WORDS`` divides texts, its numbers of tokens, its
    groups as text and the pairs of ids that end together, each ``a << 32 | b`` in
    eight bytes; None if a tokenizer changes it.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        self.one, self.other = _ByteLevel(bytes_path), _Pieces(pieces_path)
        self.lengths = [[len(t) for t in tokenizer.tokens] for tokenizer in (self.one, self.other)]
        self.sizes = [np.array(lengths, np.int64) for lengths in self.lengths]
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align words that, joined by spaces, are divided by ``_WORDS`` into the same words."""
        text = " ".join(words)
        whole = b" " + text.encode()
        a, b = self.one(" " + text), self.other(text)
        # The byte-level BPE only merges a text's own bytes, so its tokens always spell the text.
        if b"".join(map(self.other.tokens.__getitem__, b)) != whole:
            if len(words) == 1:
                self.known[text] = None
            else:
                for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                    self.learn(half)
            return
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = ((np.searchsorted(np.cumsum(sizes[ids]), ends) + 1).tolist() for sizes, ids in zip(self.sizes, (a, b), strict=True))
        i = k = 0
        for word, j, m in zip(words, *cuts, strict=True):
            self.known[word] = (j - i, m - k, *self.groups(a[i:j], b[k:m]))
            i, k = j, m

    def groups(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """Groups of tokens that spell the same bytes, and the pairs that end together."""
        if len(a) == 1 or len(b) == 1:
            return f"{','.join(map(str, a))}|{','.join(map(str, b))}", array("q", (a[-1] << 32 | b[-1],)).tobytes()
        groups, pairs = [], []
        a_lengths, b_lengths = self.lengths
        ends = list(accumulate(map(b_lengths.__getitem__, b)))
        i = k = after = end = 0
        for j, size in enumerate(map(a_lengths.__getitem__, a), 1):
            end += size
            while ends[after] < end:
                after += 1
            if ends[after] == end:
                after += 1
                single = j - i == 1 == after - k
                groups.append(f"{a[i]}|{b[k]}" if single else f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:after]))}")
                pairs.append(a[j - 1] << 32 | b[after - 1])
                i, k = j, after
        return ";".join(groups), array("q", pairs).tobytes()

    def __call__(self, text: str | None) -> tuple[int, int, str, np.ndarray] | None:
        """Numbers of tokens of both, all groups as text and all pairs; None for a text without tokens.

        No token of either goes on past the start of a word, so only words that
        weren't met before are cut.
        """
        if not text:
            return None
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        words = _WORDS.split(text) if self.other.by_words else [text]
        new = set(words).difference(self.known)
        # Only a text's first and last word may have white space outside, which joining would change.
        for edge in {words[0], words[-1]} & new:
            self.learn([edge])
        if inner := list(new.difference((words[0], words[-1]))):
            self.learn(inner)
        found = list(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > _SHORT:
                del self.known[word]
        if None in found:
            return None
        n_a, n_b, groups, pairs = zip(*found, strict=True)
        return sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)


_aligner = functools.cache(Aligner)
_COUNTS = "n_a long, n_b long, n_groups long, n_links long"


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays))


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and after some texts one without ``whole`` that has the sums of their pairs."""
    align = _aligner(*paths)
    names = ["id", "whole", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    nothing = np.empty(0, np.int64)
    for batch in (b.slice(i, _TOGETHER) for b in batches for i in range(0, len(b), _TOGETHER)):
        rows, pairs, times = [], [], []
        for text in batch.column("text"):
            n_a, n_b, groups, links = align(text.as_py()) or (0, 0, "", nothing)
            some, n = np.unique(links, return_counts=True)
            rows.append((True, n_a, n_b, len(links), len(links), hashlib.sha256(groups.encode()).hexdigest() if n_a else ""))
            pairs.append(some)
            times.append(n)
        summed, where = np.unique(np.concatenate(pairs), return_inverse=True)
        pairs.append(summed)
        times.append(np.bincount(where, np.concatenate(times), len(summed)).astype(np.int64))
        rows.append((False, 0, 0, 0, 0, ""))
        ids = pa.concat_arrays([batch.column("id"), pa.nulls(1, batch.column("id").type)])
        whole, *numbers, digests = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([ids, pa.array(whole), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests), _lists(pairs), _lists(times)], names)


def align(docs: DataFrame, bytes_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of two tokenizers go together in every text, and how usual its pairs are.

    A is the byte-level BPE of ``bytes_path`` (a tokenizers file) on a space and
    the text, B the sentencepiece model of ``pieces_path``, which adds the space.
    Tokens between two places where both cut form a group; its last tokens are
    linked.  Returns one row per input row: ``doc_id, n_a, n_b, n_groups, n_links,
    n_best`` (links whose pair is the most frequent one of its B token in the
    corpus, ties included), ``count_sum`` (how often the linked pairs occur in the
    corpus, over all links) and ``groups_sha256``, of ``a1,a2|b1;a3|b2``.  Null and
    empty texts, and texts that a tokenizer changes, have no tokens: zeros and an
    empty string.  Strings of special tokens are plain text.

    Pairs are summed in each batch before they are shuffled.  The ``frequent``
    most usual ones are counted where the texts are; only the others are joined.
    """
    paths = (bytes_path, pieces_path)
    columns = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = columns.schema["id"].dataType.simpleString()
    texts = saved(
        columns.mapInArrow(lambda b: _aligned(b, paths), f"id {id_type}, whole boolean, {_COUNTS}, groups_sha256 string, pairs array<long>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "aligned-texts",
    )
    sums = texts.where("not whole").select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    sums = saved(sums.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)), "pair-counts")
    most = sums.groupBy("b").agg(F.max("n").alias("most"))
    counts = saved(sums.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "judged-pairs")
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    # A pair that no text has comes first, so that every search finds one.
    table = docs.sparkSession.sparkContext.broadcast([np.append(v, top[c].to_numpy(np.int64)) for c, v in (("pair", -1), ("best", 0), ("n", 0))])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent pairs of each text, and its other pairs."""
        usual, *values = table.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.append(0, batch.column("pairs").value_lengths().to_numpy().cumsum())
            at = np.searchsorted(usual, pairs, "right") - 1
            known = usual[at] == pairs
            sums = [np.diff(np.append(0, np.cumsum(times * known * of[at]))[ends]) for of in values]
            left = np.append(0, np.cumsum(~known))[ends].astype(np.int32)
            rest = [pa.ListArray.from_arrays(left, x[~known]) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *rest], ["row", "n_best", "count_sum", "pairs", "times"])

    scored = saved(
        texts.where("whole").select("row", "pairs", "times").mapInArrow(counted, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "counted-texts"
    )
    rare = scored.where("size(pairs) > 0").select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    added = rare.join(counts, "pair").select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = scored.select("row", "n_best", "count_sum").unionByName(added).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    rows = texts.where("whole").select("row", F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return rows.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
