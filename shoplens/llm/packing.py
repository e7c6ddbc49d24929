"""Packing documents into training sequences by fitted length patterns."""

from __future__ import annotations

import base64
import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

SEQUENCE = 1024
END_ID = 2
#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space too long for the cutting pattern, whose time and memory grow with it.
LONG_GAP = 1 << 10
GAP = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_STEPS = 300
_RANK_BITS = 40


@functools.cache
def encoder(ranks_path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, with its one special token after the last rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def encode(text: str, ranks_path: str, long_gap: int = LONG_GAP) -> list[int]:
    """Token ids of a whole text; white space of ``long_gap`` characters or more is cut out without the pattern.

    As in the pattern, such a gap leaves its last character to the word after it.
    """
    cut = functools.partial(encoder(ranks_path).encode, allowed_special="all")
    if len(text) < long_gap:
        return cut(text)
    ids, at = [], 0
    for gap in re.finditer(f"{GAP}{{{long_gap},}}", text):
        last = gap.end() == len(text) or text.startswith(SPECIAL, gap.end())
        end = gap.end() if last else gap.end() - 1
        ids += cut(text[at : gap.start()])
        ids += encoder(ranks_path, r"[\s\S]+").encode(text[gap.start() : end])
        at = end
    return ids + cut(text[at:])


def cuts(n: int, size: int) -> list[int]:
    """Borders of the pieces of a document of ``n`` tokens; only the first piece may be shorter than ``size``."""
    return [0, *range(n % size or size, n + 1, size)]


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """All full sequences of two or three documents of the lengths at hand; rows of three lengths, 0 for none."""
    a, b = np.triu_indices(size // 2 + 1)
    a, b = a.astype(np.int64), b.astype(np.int64)
    c = size - a - b
    usable = (c >= b) & (b > 0) & ((a == 0) | present[a]) & present[b] & present[c]
    return np.stack([a, b, c], axis=1)[usable]


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern so that lengths add up to ``counts``.

    Multiplicative updates keep every repeat count non-negative.
    """
    wanted = counts.astype(np.float64)
    wanted[0] = 0
    pull = wanted[patterns].sum(1)
    repeats = np.full(len(patterns), wanted.sum() / (3 * len(patterns)))
    for _ in range(_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        made[0] = 0
        repeats *= pull / np.maximum(made[patterns].sum(1), 1e-12)
    return repeats


def _best_fill(counts: np.ndarray, size: int) -> list[int]:
    """One sequence: the longest document left, then whatever fills the room exactly, else the longest that fits."""
    left = counts.copy()
    pattern, room = [], size
    while room:
        fitting = np.flatnonzero(left[: room + 1])
        if not len(fitting):
            break
        best = int(fitting[-1])
        if pattern and best < room:
            other = room - fitting
            pairs = fitting[(left[other] > (other == fitting)) & (other > 0)]
            best = int(pairs[-1]) if len(pairs) else best
        pattern.append(best)
        left[best] -= 1
        room -= best
    return pattern


def plan(counts: np.ndarray, size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences repeat each, using up ``counts`` (by length, 0 to ``size``).

    The plan's size depends on the lengths that occur, not on how many documents
    there are.
    """
    left = counts.astype(np.int64).copy()
    out: list[tuple[list[int], int]] = []
    if left[size]:
        out.append(([size], int(left[size])))
        left[size] = 0
    patterns = _patterns(left > 0, size)
    if len(patterns):
        # Rounded so that the running sum is right, not each pattern alone.
        repeats = np.diff(np.floor(np.cumsum(_fit(patterns, left)) + 1e-9), prepend=0).astype(np.int64)
        order = np.flatnonzero(repeats)
        for lengths, times in zip(patterns[order].tolist(), repeats[order].tolist(), strict=True):
            lengths = [x for x in lengths if x]
            if (times := min(times, *(int(left[x]) // lengths.count(x) for x in lengths))) > 0:
                out.append((lengths, times))
                for x in lengths:
                    left[x] -= times
    while left.any():
        lengths = _best_fill(left, size)
        used = np.bincount(lengths, minlength=size + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        out.append((lengths, times))
        left -= used * times
    return out


def _slots(patterns: list[tuple[list[int], int]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The plan by length and rank: where each run of ranks begins, its first sequence and its offset."""
    given = [0] * (size + 1)
    keys, sequences, offsets = [], [], []
    first = 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            keys.append(length << _RANK_BITS | given[length])
            sequences.append(first)
            offsets.append(offset)
            given[length] += times
            offset += length
        first += times
    order = np.argsort(keys)
    return np.array(keys, np.int64)[order], np.array(sequences, np.int64)[order], np.array(offsets, np.int64)[order]


def pack(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE, end_id: int = END_ID
) -> DataFrame:
    """Place every document's tokens in as few sequences of ``size`` tokens as it can.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Only documents longer than a sequence are cut.  A
    null or empty text is its end token alone; repeated rows are packed each.

    Only the count of pieces by length, at most ``size`` numbers, leaves the
    executors.  A piece finds its place by its rank among those of its length,
    which it gets from its partition and its rank there, so no length, however
    common, gathers in one task.
    """
    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or "", ranks_path), end_id], "<u4")
                edges = cuts(len(ids), size)
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((at, piece, start, end - start, zlib.crc32(ids[start:end]), seen[end - start]))
                    seen[end - start] += 1
            at, piece, start, length, crc, nth = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc, nth)), pa.array(np.full(len(at), part, np.int32))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"],
            )

    cut = saved(columns.mapInArrow(pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, nth long, part int"), "pieces")
    by_part = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan(counts, size), size))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = slots.value
        for batch in batches:
            wanted = batch.column("length").to_numpy() << _RANK_BITS | batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, wanted, "right") - 1
            sequence = sequences[slot] + wanted - keys[slot]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offsets[slot])], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = cut.join(firsts, ["part", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("first")).alias("rank"))
    return ranked.mapInArrow(placed, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
