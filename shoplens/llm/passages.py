"""Removal of long passages that repeat anywhere in a corpus, found by locally consistent recompression."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

WINDOW = 35

#: Most words in a symbol, and how many words beyond a symbol's end can decide where it ends.
_SPAN, _REACH = 3, 6
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 1 << 18


class _WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ names >> np.uint64(32)) * _MIX
    return names ^ names >> np.uint64(29)


class _Spans:
    """Hashes of any span of a text's words, from one running sum."""

    def __init__(self, words: np.ndarray, base: int):
        self.powers = np.full(len(words) + 1, base, np.uint64)
        self.inverse = np.full(len(words) + 1, pow(base, -1, 1 << 64), np.uint64)
        for powers in (self.powers, self.inverse):
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
        self.sums = np.append(np.uint64(0), np.cumsum(words * self.powers[:-1], dtype=np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's symbols start, and their names, after naming runs and then pairs.

    A run of two or three equal words becomes one symbol; then a symbol whose
    name falls on the left side takes in a following one of the right side.  A
    name is a hash of what it stands for, so it is the same all over the corpus,
    and depends on nothing beyond ``_REACH`` words around the symbol.
    """
    n = len(words)
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    lengths = np.diff(np.append(starts, n))
    merged = np.ones(n, bool)
    for extra in range(1, _SPAN):
        merged[starts[(lengths > extra) & (lengths <= _SPAN)] + extra] = False
    starts = np.flatnonzero(merged)
    spans = np.diff(np.append(starts, n))
    names = _mix(words[starts] + spans.astype(np.uint64))
    right = names >> np.uint64(63) == 1
    pairs = np.flatnonzero(~right[:-1] & right[1:] & (spans[:-1] + spans[1:] <= _SPAN))
    names[pairs] = _mix(names[pairs] * _MIX + names[pairs + 1])
    left = np.ones(len(starts), bool)
    left[pairs + 1] = False
    return starts[left], names[left]


def anchors(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their lowest-named inner symbol: first window, how many, core and context.

    Equal windows have equal symbols except near their edges, so they pick the
    same one at the same place.  ``core`` hashes the words around the symbol that
    every window picking it holds; ``context`` all words of the run's windows.
    """
    n = len(words) - window + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    starts, names = symbols(words)
    ranks = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    ranks[starts] = names >> np.uint64(1)
    inner = window - 2 * _REACH - _SPAN + 1
    at = np.arange(n) + _REACH
    picked = at + np.lib.stride_tricks.sliding_window_view(ranks, inner)[_REACH : _REACH + n].argmin(1)
    first = np.flatnonzero(np.append(True, picked[1:] != picked[:-1]))
    count = np.diff(np.append(first, n))
    symbol = picked[first]
    spans = _Spans(words, 0xD1342543DE82EF95)
    core = spans(symbol - _REACH, symbol + _SPAN + _REACH)
    place = ((symbol - first) * window + count).astype(np.uint64)
    context = _mix(spans(first, first + count + window - 1) + place * _MIX)
    return first, count, core.view(np.int64), context.view(np.int64)


def _words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return words, np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _parse(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
            found = [anchors(_words(t.as_py())[1], window) for t in some.column("text")]
            of = np.repeat(some.column("key").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(of), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))], ["key", "first", "count", "core", "context"])


def _open_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window in the runs that are still open."""
    for batch in batches:
        for key, text, runs in zip(*(batch.column(c) for c in ("key", "text", "open")), strict=True):
            words = _words(text.as_py())[1]
            at = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in runs.as_py()])
            one, two = (_Spans(words, base)(at, at + window).view(np.int64) for base in (0xAF251AF3B0F025B5, 0x2545F4914F6CDD1D))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), key.as_py())), *map(pa.array, (at, one, two))], ["key", "first", "one", "two"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of every text outside its repeated windows."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("repeated"), strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            edges = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py() or ():
                edges[run["first"]] += 1
                edges[run["first"] + run["count"] + window - 1] -= 1
            left = [w for w, over in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not over]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the words of passages that also occur elsewhere.

    A word goes when some ``window`` consecutive words around it also start at
    another place of the corpus, the same document included, judged on the input.
    Returns one row per input row: ``doc_id, n_words, n_removed, kept``, the
    words left, joined by single spaces.  Null and empty texts have no words;
    repeated rows repeat each other.

    Only cores are counted over the corpus.  Where a core repeats and all its
    contexts are equal, the whole run of windows is a repeat.  Where contexts
    differ, one text for each context shows its windows, and those are compared.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(F.col(text_column)).alias("key"))
    id_type = texts.schema["id"].dataType.simpleString()
    runs = saved(
        texts.select("key", "text").mapInArrow(lambda b: _parse(b, window), "key long, first long, count long, core long, context long"), "runs"
    )
    # Counts are stored before they are joined back: the joins then deal out both
    # sides themselves, and Spark can split a core that very many texts share.
    repeated = saved(runs.groupBy("core").count().where("count > 1").select("core"), "shared-cores")
    shared = saved(runs.join(repeated, "core"), "shared-runs")
    contexts = saved(shared.groupBy("core", "context").agg(F.count("*").alias("n"), F.min("key").alias("shown")), "contexts")
    several = contexts.groupBy("core").agg((F.count("*") > 1).alias("several"))
    contexts = saved(contexts.join(several, "core"), "judged-contexts")
    judged = shared.join(contexts, ["core", "context"])
    run = F.struct("first", "count")
    # Sets are merged before the shuffle, so many copies of a text send their runs once per task.
    marks = saved(
        judged.groupBy("key").agg(
            F.collect_set(F.when(F.col("n") > 1, run)).alias("sure"),
            F.collect_set(F.when(F.col("several") & (F.col("key") == F.col("shown")), run)).alias("open"),
        ),
        "marks",
    )
    windows = saved(
        texts.select("key", "text").join(marks.where("size(open) > 0").select("key", "open"), "key")
        .mapInArrow(lambda b: _open_windows(b, window), "key long, first long, one long, two long"),
        "open-windows",
    )
    twice = windows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    more = windows.join(twice, ["one", "two"]).groupBy("key").agg(F.collect_set(F.struct("first", F.lit(1).cast("long").alias("count"))).alias("more"))
    empty = F.array().cast("array<struct<first:bigint,count:bigint>>")
    repeated = marks.join(more, "key", "left").select("key", F.concat("sure", F.coalesce("more", empty)).alias("repeated"))
    return texts.join(repeated, "key", "left").select("id", "text", "repeated").mapInArrow(
        lambda b: _cut(b, window), f"doc_id {id_type}, n_words long, n_removed long, kept string"
    )
