"""Removal of long repeated byte strings, found in sorted suffixes that grow by one symbol of each text a round."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

LENGTH = 200
#: Bytes of an anchor, a power of two from 16 on; every string of ``LENGTH`` bytes has some.
ANCHOR = 64
#: Most different stretches around one anchor that meet in one task; beyond, their strings meet one by one.
CROWD = 1 << 10
#: Bytes of stretches whose suffixes are sorted together.
COLLECTION = 1 << 24

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _neighbours(common: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that entries in a new order share with the one before them; right where that came earlier in the old order."""
    after, upto = order[:-1] + 1, order[1:] + 1
    # From the end on, so that the stretches between two pairs have one entry at most.
    pairs = np.stack([after, upto], 1)[::-1].ravel()
    least = np.minimum.reduceat(np.append(common, 0), pairs)[::2][::-1] if len(pairs) else common[:0]
    return np.append(0, least) if len(order) else least


def repeated_starts(strings: list[bytes], anchors: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``length`` bytes start that also start elsewhere, equally far from an anchor: numbers of strings, and places.

    Strings are laid side by side with their anchors in one row.  Each round takes
    the next symbol of each, from the end on, out of a file that holds the rows one
    after another.  In the order of the suffixes behind them these symbols are the
    collection's Burrows-Wheeler transform of this row; sorted, they give the order
    of the suffixes that are one longer, and what neighbours have in common.
    """
    sizes, before = (np.array(x, np.int64) for x in ([len(s) for s in strings], anchors))
    behind = sizes - before
    top, m = int(behind.max()), len(strings)
    first, end = top - behind, top + before
    rows = int(end.max())
    found: list[tuple[np.ndarray, np.ndarray]] = []
    with tempfile.TemporaryFile() as file:
        table = np.zeros((rows, m), np.uint8)
        owners = np.repeat(np.arange(m), sizes)
        table[np.repeat(end - 1 + np.cumsum(sizes) - sizes, sizes) - np.arange(len(owners)), owners] = np.frombuffer(b"".join(strings), np.uint8)
        file.write(table)
        del table, owners
        file.seek(0)
        entering = np.argsort(first, kind="stable")
        borders = np.searchsorted(first[entering], np.arange(rows + 1))
        who, common = entering[:0], np.empty(0, np.int32)
        for row in range(rows):
            symbols = np.frombuffer(file.read(m), np.uint8)
            if not (stay := end[who] > row).all():
                left = np.flatnonzero(stay)
                who, common = who[left], _neighbours(common, left)
            new = entering[borders[row] : borders[row + 1]]
            if len(new):  # these end here, and nothing comes before the empty suffix
                common[:1] = 0
                who, common = np.append(new, who), np.append(np.zeros(len(new), np.int32), common)
            transform = symbols[who]
            order = np.argsort(transform, kind="stable")
            who, transform = who[order], transform[order]
            common = _neighbours(common, order) + 1
            common[np.flatnonzero(np.append(True, transform[1:] != transform[:-1])) if len(who) else []] = 0
            if row + 1 >= length and len(same := np.flatnonzero(common >= length)):
                both = np.union1d(who[same], who[same - 1])
                found.append((both, end[both] - 1 - row))
    numbers, places = zip(*found, strict=True) if found else ([entering[:0]], [entering[:0]])
    return np.concatenate(numbers), np.concatenate(places)


def _stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that share their lowest-hashed anchor.

    Returns their first strings, how many there are, how far into the first the anchor is, and its hash.

    Equal strings pick their anchor at the same place in them, so they have equal
    anchor hashes and lie equally far from the anchor.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    hashes, step = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)), 8
    while step < ANCHOR:
        hashes = (hashes[:-step] ^ hashes[:-step] >> np.uint64(32)) * _PRIME + hashes[step:]
        step *= 2
    hashes = (hashes ^ hashes >> np.uint64(29)) * _PRIME
    span = length - ANCHOR + 1
    ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    # The least of each span from running minima to both sides of fixed borders.
    blocks = np.append(ranked, np.full(-len(ranked) % span, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()[span - 1 : span - 1 + n]
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:n]
    picked = (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, picked[1:] != picked[:-1]))
    return first, np.diff(np.append(first, n)), picked[first] - first, hashes[picked[first]].view(np.int64)


def _parse(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
            found, contexts = [], []
            for text in some.column("text"):
                data = text.as_py() or b""
                found.append(_stretches(data, length))
                contexts += [xxhash.xxh64_intdigest(data[a : a + n + length - 1]) for a, n in zip(*(f.tolist() for f in found[-1][:2]), strict=True)]
            keys = np.repeat(some.column("key").to_numpy(), [len(f[0]) for f in found])
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *columns, pa.array(np.array(contexts, np.uint64).view(np.int64))], ["key", "first", "count", "into", "anchor", "context"])


def _shown(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that each text has to show; copies that follow each other show them once."""
    last = None
    for batch in batches:
        rows = []
        for key, text, shows in zip(*(batch.column(c) for c in ("key", "text", "shows")), strict=True):
            if key != last:
                data, last = text.as_py(), key
                rows += [(s["anchor"], s["context"], s["into"], data[s["first"] : s["first"] + s["count"] + length - 1]) for s in shows.as_py()]
        *numbers, parts = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(n, pa.int64()) for n in numbers), pa.array(parts, pa.binary())], ["anchor", "context", "into", "bytes"])


def _sorted_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of stretches that come in order of their anchors; an anchor's stretches stay together."""
    def judged() -> pa.RecordBatch:
        numbers, starts = repeated_starts([r[3] for r in rows], [r[2] for r in rows], length)
        keys = [pa.array(np.array([r[i] for r in rows], np.int64)[numbers]) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(starts)], ["anchor", "context", "start"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "into", "bytes")), strict=True):
            if size >= COLLECTION and row[0] != rows[-1][0]:
                yield judged()
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield judged()


def _single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A digest of every string of the stretches around very common anchors."""
    for batch in batches:
        for anchor, context, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "bytes")), strict=True):
            digests = [xxhash.xxh3_128_digest(data[i : i + length]) for i in range(len(data) - length + 1)]
            keys = [pa.array(np.full(len(digests), key, np.int64)) for key in (anchor, context)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(np.arange(len(digests))), pa.array(digests, pa.binary())], ["anchor", "context", "start", "digest"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column("text"), batch.column("repeated"), strict=True):
            data = text.as_py() or b""
            if not (runs := runs.as_py()):
                rows.append((len(data), 0, 0, data))
                continue
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, [r["first"] for r in runs], 1)
            np.add.at(edges, [r["first"] + r["count"] + length - 1 for r in runs], -1)
            over = np.cumsum(edges[:-1]) > 0
            spans = int(over[0]) + int(np.count_nonzero(over[1:] & ~over[:-1]))
            rows.append((len(data), int(over.sum()), spans, np.frombuffer(data, np.uint8)[~over].tobytes()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Every document without the bytes of strings that also occur elsewhere.

    A byte goes when a string of ``length`` bytes around it also starts at another
    place of the corpus, the same document included, judged on the input.  Returns
    one row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (unbroken runs of
    removed bytes) and ``kept``, the bytes left.  Null texts are empty; repeated
    rows repeat each other.  ``length`` is more than ``ANCHOR``.

    Equal strings share an anchor, a short string picked by its hash, so only the
    stretches around anchors that occur twice are compared.  Equal stretches are
    counted before they are compared with others; sorted suffixes of the different
    ones around the same anchor show what they share.  Where more than ``crowd``
    meet, as around a passage that very many documents quote, each string is
    counted by its digest.
    """
    text = F.col(text_column).cast("binary")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    id_type = texts.schema["id"].dataType.simpleString()
    runs = saved(texts.select("key", "text").mapInArrow(lambda b: _parse(b, length), "key long, first long, count long, into long, anchor long, context long"), "stretches")
    # Stored before they are joined back, so that Spark can split an anchor that very many texts share.
    twice = saved(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    shared = saved(runs.join(twice, "anchor"), "shared-stretches")
    kinds = saved(shared.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "count", "into")).alias("shown")), "different-stretches")
    sizes = saved(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchors-to-compare")
    compared = kinds.join(sizes, "anchor")
    shows = compared.groupBy("shown.key").agg(F.collect_list(F.struct("shown.first", "shown.count", "shown.into", "anchor", "context")).alias("shows"))
    parts = saved(texts.select("key", "text").join(shows, "key").mapInArrow(lambda b: _shown(b, length), "anchor long, context long, into long, bytes binary"), "shown-stretches")
    parts = parts.join(sizes, "anchor")
    few = parts.where(F.col("kinds") <= crowd).select("anchor", "context", "into", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    found = few.mapInArrow(lambda b: _sorted_suffixes(b, length), "anchor long, context long, start long")
    singles = saved(parts.where(F.col("kinds") > crowd).select("anchor", "context", "bytes").mapInArrow(lambda b: _single_strings(b, length), "anchor long, context long, start long, digest binary"), "single-strings")
    again = saved(singles.groupBy("digest").count().where("count > 1").select("digest"), "repeated-strings")
    found = found.unionByName(singles.join(again, "digest").select("anchor", "context", "start"))
    found = found.groupBy("anchor", "context").agg(F.collect_set("start").alias("starts"))
    judged = saved(kinds.join(found, ["anchor", "context"], "left").where("n > 1 or starts is not null").select("anchor", "context", "n", "starts"), "judged-stretches")
    whole = F.array(F.struct("first", "count"))
    some = F.transform("starts", lambda s: F.struct((F.col("first") + s).alias("first"), F.lit(1).cast("long").alias("count")))
    marks = shared.join(judged, ["anchor", "context"]).select("key", F.explode(F.when(F.col("n") > 1, whole).otherwise(some)).alias("run"))
    marks = saved(marks.groupBy("key").agg(F.collect_set("run").alias("repeated")), "repeated-stretches")
    return texts.join(marks, "key", "left").select("id", "text", "repeated").mapInArrow(
        lambda b: _cut(b, length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
