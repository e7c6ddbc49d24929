"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.tables import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Most fingerprints that one tree holds.
TREE_SIZE = 8192

_BLOCK = 1 << 15  # shingles whose bits are counted at once
_ALL = (1 << 64) - 1


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased.  A bit is 1 if set in over half of the shingles' XXH64
    values.  A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    ones = np.zeros(64, np.int64)
    n = len(words) - width + 1
    for at in range(0, n, _BLOCK):
        part = words[at : min(at + _BLOCK, n) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def tree_links(codes: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """Root every fingerprint of a shard in its group of linked ones, by index.

    The shard's BK-tree keys each child by its Hamming distance to the parent.
    All fingerprints descend it together: at a node with distance d they follow
    only the edges d - radius to d + radius, which reach every match.
    """
    parents = np.arange(len(codes))
    todo = [(np.arange(len(codes)), np.arange(len(codes)))]
    while todo:
        tree, asking = todo.pop()
        node, rest = tree[0], tree[1:]
        away = np.bitwise_count(codes[asking] ^ codes[node]).astype(np.int8)
        near = asking[away <= radius]
        if len(near) > 1 or (len(near) and near[0] != node):
            _unite(parents, np.append(near, node))
        if not len(rest):
            continue
        keys = np.bitwise_count(codes[rest] ^ codes[node]).astype(np.int8)
        order = np.argsort(keys, kind="stable")
        for child in np.split(rest[order], np.flatnonzero(np.diff(keys[order])) + 1):
            key = np.int8(np.bitwise_count(codes[child[0]] ^ codes[node]))
            follow = asking[np.abs(away - key) <= radius]
            # A pair is found from its later member, so those before the subtree needn't ask.
            follow = follow[follow >= child[0]]
            if len(follow) > 1:
                todo.append((child, follow))
    return _roots(parents)


def _roots(parents: np.ndarray) -> np.ndarray:
    while (up := parents[parents]).tobytes() != parents.tobytes():
        parents = up
    return parents


def _unite(parents: np.ndarray, members: np.ndarray) -> None:
    tops = members
    while (up := parents[tops]).tobytes() != tops.tobytes():
        tops = up
    least = tops.min()
    parents[tops] = least
    parents[members] = least


def _narrower(mask: int, radius: int) -> list[int]:
    """Masks that fix one more block of the bits that ``mask`` leaves free.

    The free bits are cut into radius + 1 blocks, so two fingerprints within the
    radius agree on one of them at least.
    """
    free = [1 << b for b in range(64) if not mask >> b & 1]
    blocks = np.array_split(np.arange(len(free)), radius + 1)
    return [mask | sum(free[i] for i in block) for block in blocks]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _search(batches: Iterator[pa.RecordBatch], radius: int, tree_size: int) -> Iterator[pa.RecordBatch]:
    """Links in every shard of a partition sorted by ``mask, part``; rows of larger shards go back unsearched."""

    def out(codes: np.ndarray, roots: np.ndarray | None, masks: np.ndarray) -> pa.RecordBatch:
        linked = pa.nulls(len(codes), pa.int64()) if roots is None else pa.array(roots)
        return pa.RecordBatch.from_arrays([pa.array(codes), linked, pa.array(masks)], ["a", "b", "mask"])

    def links(rows: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.append(0, ends)[: len(ends)]
        found = []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            if end - start > tree_size:
                yield out(rows[start:end, 2], None, rows[start:end, 0])
                continue
            codes = rows[start:end, 2]
            roots = tree_links(codes.view(np.uint64), radius)
            if (linked := roots != np.arange(len(codes))).any():
                found.append(np.stack([codes[linked], codes[roots[linked]]]))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield out(a, b, np.zeros(len(a), np.int64))

    rows, passing = np.empty((0, 3), np.int64), None
    for batch in batches:
        rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
        if passing is not None:
            same = int((rows[:, :2] == passing).all(1).sum())
            yield out(rows[:same, 2], None, rows[:same, 0])
            rows = rows[same:]
        if not len(rows):
            continue
        passing = None
        ends = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        yield from links(rows, ends)
        rows = np.ascontiguousarray(rows[ends[-1] :] if len(ends) else rows)
        if len(rows) > tree_size:
            yield out(rows[:, 2], None, rows[:, 0])
            rows, passing = rows[:0], rows[0, :2]
    yield from links(rows, np.array([len(rows)]))


def fingerprint_links(codes: DataFrame, radius: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a, b`` that connect every two fingerprints (``code``) within ``radius`` bits.

    Fingerprints are sharded by each of radius + 1 blocks of their bits; a match
    shares a shard.  Each shard's tree is built in the task where its
    fingerprints meet.  A shard of over ``tree_size`` fingerprints is cut again
    by the bits that it leaves free.  Bits run out before trees do, so every tree
    is bounded, and at most six turns are needed.
    """
    sharded = codes.select(F.explode(F.array(*(F.lit(_signed(m)) for m in _narrower(0, radius)))).alias("mask"), "code")
    links = None
    while True:
        searched = saved(
            sharded.select("mask", F.col("mask").bitwiseAND(F.col("code")).alias("part"), "code")
            .repartition("mask", "part").sortWithinPartitions("mask", "part")
            .mapInArrow(lambda batches: _search(batches, radius, tree_size), "a long, b long, mask long"),
            "fingerprint-links",
        )
        found = searched.where("b is not null").select("a", "b")
        links = found if links is None else links.unionByName(found)
        large = searched.where("b is null").select("mask", F.col("a").alias("code"))
        masks = [r.mask for r in large.select("mask").distinct().collect()]  # 4^6 at most
        if not masks:
            return links
        inner = [(m, _signed(n)) for m in masks for n in _narrower(m % (1 << 64), radius)]
        table = pa.table({"mask": [m for m, _ in inner], "next": [n for _, n in inner]})
        narrower = F.broadcast(codes.sparkSession.createDataFrame(table))
        sharded = large.join(narrower, "mask").select(F.col("next").alias("mask"), "code")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``radius`` bits, and
    a group is all that links reach; its id is its smallest document id.  Equal
    fingerprints are searched once.  Returns one row per input row.  Null and
    empty texts share fingerprint 0; null ids never name a group unless all of
    its ids are null.
    """
    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    prints = saved(columns.mapInArrow(fingerprints, f"doc_id {id_type}, code long"), "fingerprints")
    codes = saved(prints.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    roots = components(fingerprint_links(codes, radius))
    grouped = codes.join(roots, codes.code == roots.node, "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    # Stored, so that Spark deals out both sides of the join and can split a large group.
    grouped = saved(grouped, "grouped-codes")
    heads = saved(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "heads")
    named = grouped.join(heads, "root").select("code", "component_id")
    return prints.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose id names their group, with all their columns.

    Only the ids to drop are joined back.  Rows that repeat an id count as one
    document and stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, id_column, text_column)
    heads = groups.where("doc_id = component_id").select("doc_id").distinct()
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct().join(heads, "doc_id", "left_anti")
    return docs.join(gone.withColumnRenamed("doc_id", id_column), id_column, "left_anti").select(docs.columns)
