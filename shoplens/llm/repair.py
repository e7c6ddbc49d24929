"""Repair of damaged conversations: the cheapest edits that make roles alternate, by a search that shares edit histories."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

#: Costs of the edits; an unfinished text that stays costs one more.
INSERT, REROLE, DELETE, UNFINISHED = 2, 2, 3, 1
#: What separates words, and what ends a finished text.
BLANKS, ENDINGS = " \t\n\v\f\r", [".", "!", "?"]
#: A stretch of a conversation that is searched at once has at most 2^STRETCH_BITS turns.
STRETCH_BITS = 10

#: A repaired conversation is empty, or an optional system turn and then pairs of
#: a user's and an assistant's turn.  States: nothing yet, after the system turn,
#: after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEEP = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}
_PRIME = (1 << 61) - 1


class _Edits:
    """A history of edits: its last letter, linked to the history before it, which others may share.

    ``ups[k]`` is the history 2^k edits shorter, and ``hash`` covers all letters.
    """

    __slots__ = ("letter", "length", "hash", "ups")

    def __init__(self, before: _Edits | None, letter: str):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) % _PRIME if before else 0
        self.ups = [before] if before else []
        while self.ups and len(self.ups[-1].ups) >= len(self.ups):
            self.ups.append(self.ups[-1].ups[len(self.ups) - 1])

    def text(self) -> str:
        letters, at = [], self
        while at.ups:
            letters.append(at.letter)
            at = at.ups[0]
        return "".join(reversed(letters))

    def shortened(self, length: int) -> _Edits:
        at = self
        while at.length > length:
            at = at.ups[(at.length - length).bit_length() - 1]
        return at


def _less(one: _Edits, other: _Edits) -> bool:
    """Whether ``one`` comes first in the order of strings, by a search for the longest common prefix."""
    length = min(one.length, other.length)
    a, b = one.shortened(length), other.shortened(length)
    if a.hash != b.hash:
        for k in reversed(range(len(a.ups))):
            if k < len(a.ups) and a.ups[k].hash != b.ups[k].hash:
                a, b = a.ups[k], b.ups[k]
        if a.ups[0] is b.ups[0]:
            return a.letter < b.letter
    elif a is b:
        return one.length < other.length
    return one.text() < other.text()  # equal hashes of different objects prove nothing


def _offer(best: dict, state: int, cost: int, before: _Edits, letter: str) -> None:
    held = best.get(state)
    if held is None or cost <= held[0]:
        edits = _Edits(before, letter)
        if held is None or cost < held[0] or _less(edits, held[1]):
            best[state] = (cost, edits)


def _with_inserts(best: dict) -> dict:
    """Also reach states by inserting empty turns; two in a row are the most that can pay."""
    for state in (_START, _SYSTEM, _USER, _ASSISTANT, _USER):
        if state in best:
            cost, edits = best[state]
            _offer(best, _NEXT[state], cost + INSERT, edits, "I")
    return best


@functools.lru_cache(1 << 14)
def cheapest_edits(codes: str) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a stretch of turns from each state to each: ``entry, exit, cost, edits``.

    ``codes`` has two letters a turn: its role's initial, and its fault or ``-``.
    Of equally cheap edits, those that come first as a string count.  Neither of
    two such strings can be the beginning of the other, so the best of a whole is
    made of the best of its parts.
    """
    found = []
    for entry in range(4):
        best = _with_inserts({entry: (0, _Edits(None, ""))})
        for role, fault in zip(codes[::2], codes[1::2], strict=True):
            after: dict = {}
            for state, (cost, edits) in best.items():
                _offer(after, state, cost + DELETE, edits, "D")
                if fault not in "bd":
                    stays = cost + (UNFINISHED if fault == "t" else 0)
                    if (state, role) in _KEEP:
                        _offer(after, _KEEP[state, role], stays, edits, "K")
                    _offer(after, _NEXT[state], stays + REROLE, edits, "R")
            best = _with_inserts(after)
        found += [(entry, state, cost, edits.text()) for state, (cost, edits) in best.items()]
    return found


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ways = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        rows = [[dict(zip(("entry", "exit", "cost", "edits"), way, strict=True)) for way in cheapest_edits(c)] for c in batch.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, ways)], [*batch.schema.names, "ways"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: cost, illegal neighbours, and the chosen edits of each stretch."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("codes", pa.string()), ("entry", pa.int32()), ("edits", pa.string())]))
    for batch in batches:
        costs, illegal, parts = [], [], []
        for stretches in batch.column("stretches").to_pylist():
            best = {_START: (0, "", ())}
            for s in stretches:
                after: dict = {}
                for way in s["ways"]:
                    if way["entry"] in best:
                        cost, text, before = best[way["entry"]]
                        new = (cost + way["cost"], text + way["edits"])
                        if way["exit"] not in after or new < after[way["exit"]][:2]:
                            part = {"first": s["first"], "codes": s["codes"], "entry": way["entry"], "edits": way["edits"]}
                            after[way["exit"]] = (*new, (before, part))
                best = after
            cost, _, chain = min((best[s] for s in (_START, _ASSISTANT) if s in best), key=lambda b: b[:2])
            chosen = []
            while chain:
                chain, last = chain
                chosen.append(last)
            roles = "".join(s["codes"][::2] for s in stretches)
            costs.append(cost)
            illegal.append(sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:], strict=False)))
            parts.append(chosen[::-1])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(parts, kind)], ["conv_id", "cost", "illegal", "parts"])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that edits leave: the place of the old turn, null for a new one, and the new role, null if it stays."""
    for batch in batches:
        rows = []
        for at, (first, codes, state, edits) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("first", "codes", "entry", "edits")), strict=True)):
            nth = 0
            for step, edit in enumerate(edits):
                if edit != "D":
                    state = _KEEP[state, codes[2 * nth]] if edit == "K" else _NEXT[state]
                    rows.append((at, first, step, None if edit == "I" else first + nth, None if edit == "K" else _ROLES[state]))
                nth += edit != "I"
        at, *columns = zip(*rows, strict=True) if rows else [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(at, pa.int64())), *map(pa.array, columns, types)], ["conv_id", "first", "step", "place", "new_role"])


def _judged(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Turns in order, each with its ``place`` among all and its first ``fault``: b(lank), d(uplicate), t(runcated) or -."""
    text = F.coalesce(F.col(text_column), F.lit(" "))
    columns = turns.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit(" ")).alias("role"), text.alias("text"),
        F.rand(1).alias("lot"),
    )
    # Ranges of rows, not whole conversations, go to a task: a very long one is split.
    order = ["conv_id", "turn", "role", "text", "lot"]
    placed = saved(columns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).drop("lot"), "turns-in-order")
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    said = placed.withColumns({"end": end, "said": F.sha2(F.concat_ws("\n", "role", "text"), 256)})
    again = said.where("end <> ''").groupBy("conv_id", "said").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = saved(again.select(F.col("conv_id").alias("of"), F.col("said").alias("words"), "earliest"), "repeated-turns")
    known = said.join(again, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("words")), "left")
    fault = F.when(F.col("end") == "", "b").when(F.col("place") > F.col("earliest"), "d").when(~F.col("end").isin(ENDINGS), "t").otherwise("-")
    return known.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


class Repair(NamedTuple):
    """``audits`` has one row per conversation, ``turns`` the rows of the repaired conversations."""

    audits: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> Repair:
    """Make every conversation an optional system turn and then pairs of a user's and an assistant's turn, or empty.

    Turns are ordered by number, null first, then by role and text.  A turn's first
    fault counts: blank, duplicate (role and text came earlier in the conversation)
    or truncated (its last character isn't one of ``ENDINGS``).  Blank and duplicate
    turns go.  The cheapest edits are chosen, and of equally cheap ones those whose
    initials come first: K(eep), R(erole), D(elete), I(nsert an empty turn).

    ``audits``: ``conv_id, gaps`` (numbers missing between the lowest and the
    highest turn), ``blank, duplicate, truncated, illegal`` (neighbours whose roles
    may not follow each other), ``cost, audit``.  ``turns``: ``conv_id, step, role,
    text``, ordered by ``step``.  Null roles and texts count as one space; rows
    without a conversation id form one conversation.

    Conversations are searched in stretches of at most 2^STRETCH_BITS turns, from
    every state that a stretch may begin in, and the results joined, so the turns
    of one very long conversation spread over many tasks.
    """
    judged = saved(_judged(turns, id_column, turn_column, role_column, text_column), "judged-turns")
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), "fault")
    stretches = judged.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(
        F.min("place").alias("first"), F.array_join(F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))["code"], "").alias("codes")
    )
    searched = stretches.select("conv_id", "first", "codes").mapInArrow(
        _searched, f"conv_id {_type(judged)}, first long, codes string, ways array<struct<entry:int,exit:int,cost:bigint,edits:string>>"
    )
    whole = searched.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "codes", "ways"))).alias("stretches"))
    chosen = saved(
        whole.mapInArrow(_joined, f"conv_id {_type(judged)}, cost long, illegal long, parts array<struct<first:bigint,codes:string,entry:int,edits:string>>"), "chosen-edits"
    )

    numbers = judged.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(name) for f, name in zip("bdt", ("blank", "duplicate", "truncated"), strict=True)))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counts = numbers.groupBy(F.col("conv_id").alias("of")).agg(gaps.alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    audits = chosen.join(counts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("parts.edits", "").alias("audit")
    )

    steps = chosen.select("conv_id", F.inline("parts")).mapInArrow(_steps, f"conv_id {_type(judged)}, first long, step int, place long, new_role string")
    order = F.struct("first", "step").alias("step")
    new = steps.where("place is null").select("conv_id", order, F.col("new_role").alias("role"), F.lit("").alias("text"))
    old = steps.where("place is not null").join(judged.select("place", "role", "text"), "place").select("conv_id", order, F.coalesce("new_role", "role").alias("role"), "text")
    return Repair(audits, old.unionByName(new))


def _type(judged: DataFrame) -> str:
    return judged.schema["conv_id"].dataType.simpleString()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``audits`` of ``repair`` with a digest of each repaired conversation, for every ``conv_id`` of ``conversations``.

    A conversation without turns has zeros and empty strings.  The digest covers
    ``role:text`` of all turns in order, one per line.
    """
    audits, repaired = repair(turns)
    line = F.struct("step", F.concat_ws(":", "role", "text").alias("line"))
    digests = repaired.groupBy(F.col("conv_id").alias("repaired")).agg(F.sha2(F.array_join(F.sort_array(F.collect_list(line))["line"], "\n"), 256).alias("repaired_sha256"))
    every = conversations.select(F.col("conv_id").alias("every")).distinct()
    found = every.join(audits, F.col("every").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("every").eqNullSafe(F.col("repaired")), "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        F.col("every").alias("conv_id"), *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
