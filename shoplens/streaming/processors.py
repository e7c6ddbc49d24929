"""Keyed stateful processors for ordered event patterns on a stream.

Rows reach a stateful operator unsorted and spread over micro-batches.  The
processor buffers each key's events and releases them in (time, seq) order
once the watermark has passed them: every later row is either at or after the
watermark or dropped as late, so the released order is final.  A small
pattern object then consumes the released events and keeps its own compact
memo (the last few events, an open burst, the creates waiting for a pay, a
click counter).  A timer at the earliest buffered time, and one at the
pattern's next deadline, wake the key up when the watermark moves.

The patterns are the streaming twins of the batch operators in
``shoplens.operators``; on input that is not late they give the same rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

EVENT_FIELDS = ["t", "seq", "kind", "a", "b"]
MEMO_SCHEMA = T.StructType([T.StructField("memo", T.StringType())])

# Output rows of every pattern: the key as text, the pattern's label and the
# matched events' first/last times and seqs, a count, free text, and the
# output's event time (the last time as a timestamp) for chained operators.
OUTPUT_SCHEMA = ("key string, label string, first_t long, first_seq long, last_t long, last_seq long, "
                 "n long, note string, event_ts timestamp")


class Pattern:
    """Consumes one key's events in order; returns output tuples."""

    def start(self) -> dict:
        return {}

    def step(self, memo: dict, ev: dict) -> list[tuple]:
        return []

    def expire(self, memo: dict, watermark: int) -> list[tuple]:
        return []

    def deadline(self, memo: dict) -> int | None:
        return None

    def done(self, memo: dict, watermark: int | None) -> bool:
        """True when the memo can be dropped: nothing left that a later event could change."""
        return memo == self.start()


class StrictRun(Pattern):
    """``times`` adjacent events of kind ``hit`` spanning below (or at most) ``within``."""

    def __init__(self, times: int, within: int, inclusive: bool, label: str):
        self.times, self.within, self.inclusive, self.label = times, within, inclusive, label

    def start(self):
        return {"last": []}

    def done(self, memo, watermark):
        # the remembered events can still start a match until they are older than the limit
        return not memo["last"] or (watermark is not None and watermark - memo["last"][-1][0] > self.within)

    def step(self, memo, ev):
        last = (memo["last"] + [[ev["t"], ev["seq"], ev["kind"] == "hit"]])[-self.times:]
        memo["last"] = last
        if len(last) == self.times and all(e[2] for e in last):
            span = last[-1][0] - last[0][0]
            if span <= self.within if self.inclusive else span < self.within:
                return [(self.label, last[0][0], last[0][1], last[-1][0], last[-1][1], self.times, None)]
        return []


class AnchoredBurst(Pattern):
    """Bursts of hits inside a fixed deadline after the first one; a non-hit cancels."""

    def __init__(self, within: int, min_hits: int, label: str):
        self.within, self.min_hits, self.label = within, min_hits, label

    def start(self):
        return {"open": None}

    def _close(self, memo):
        b, memo["open"] = memo["open"], None
        if b and b[4] >= self.min_hits:
            return [(self.label, b[0], b[1], b[2], b[3], b[4], None)]
        return []

    def step(self, memo, ev):
        out = []
        b = memo["open"]
        if b is not None and ev["t"] <= b[0] + self.within:
            if ev["kind"] == "hit":
                memo["open"] = [b[0], b[1], ev["t"], ev["seq"], b[4] + 1]
            else:
                memo["open"] = None
            return out
        if b is not None:
            out = self._close(memo)
        if ev["kind"] == "hit":
            memo["open"] = [ev["t"], ev["seq"], ev["t"], ev["seq"], 1]
        return out

    def expire(self, memo, watermark):
        b = memo["open"]
        if b is not None and watermark > b[0] + self.within:
            return self._close(memo)
        return []

    def deadline(self, memo):
        b = memo["open"]
        return None if b is None else b[0] + self.within + 1


class PayTimeout(Pattern):
    """Each create waits for the first later pay; under ``within`` s it is paid, else it times out."""

    def __init__(self, within: int):
        self.within = within

    def start(self):
        return {"waiting": []}

    def step(self, memo, ev):
        out = []
        if ev["kind"] == "create":
            memo["waiting"].append([ev["t"], ev["seq"]])
        elif ev["kind"] == "pay":
            for t, seq in memo["waiting"]:
                if ev["t"] - t < self.within:
                    out.append(("paid", t, seq, ev["t"], ev["seq"], 1, None))
                else:
                    out.append(("timeout", t, seq, t + self.within, None, 0, None))
            memo["waiting"] = []
        return out

    def expire(self, memo, watermark):
        out, keep = [], []
        for t, seq in memo["waiting"]:
            if t + self.within <= watermark:
                out.append(("timeout", t, seq, t + self.within, None, 0, None))
            else:
                keep.append([t, seq])
        memo["waiting"] = keep
        return out

    def deadline(self, memo):
        if not memo["waiting"]:
            return None
        return min(t for t, _ in memo["waiting"]) + self.within


class DailyCap(Pattern):
    """The first ``limit`` events of the key pass; event ``limit + 1`` raises one warning.

    The key includes the local day; the memo is dropped once the watermark
    passes the end of that day (``a`` carries the day's end in epoch seconds).
    """

    def __init__(self, limit: int):
        self.limit = limit

    def start(self):
        return {"n": 0, "day_end": None}

    def step(self, memo, ev):
        memo["n"] += 1
        memo["day_end"] = int(ev["a"])
        if memo["n"] <= self.limit:
            return [("accepted", ev["t"], ev["seq"], ev["t"], ev["seq"], memo["n"], ev["b"])]
        if memo["n"] == self.limit + 1:
            return [("warning", ev["t"], ev["seq"], ev["t"], ev["seq"], memo["n"], f"click over {self.limit} times")]
        return []

    def deadline(self, memo):
        return memo["day_end"]

    def done(self, memo, watermark):
        return watermark is not None and memo["day_end"] is not None and watermark >= memo["day_end"]


class OrderedPatternProcessor(StatefulProcessor):
    """Buffer a key's events, release them in (t, seq) order behind the watermark, feed a pattern.

    All of a key's state (the pattern's memo, the events not yet released and
    the timers already registered) is one small JSON value, so a call costs one
    read and one write to the state store.  The buffer holds only events newer
    than the watermark, i.e. at most the allowed delay's worth of a key's events.
    """

    def __init__(self, pattern: Pattern):
        self.pattern = pattern

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", MEMO_SCHEMA)

    def _timer(self, st: dict, when_s: int) -> None:
        ms = when_s * 1000
        if ms not in st["timers"]:
            self.handle.registerTimer(ms)
            st["timers"].append(ms)

    def _run(self, key, watermark_ms: int, fresh: list[tuple]):
        raw = self.state.get()
        if raw is None and not fresh:
            return  # a timer left over from a key whose state is already gone
        st = json.loads(raw[0]) if raw is not None else {"memo": self.pattern.start(), "buf": [], "timers": []}
        watermark = watermark_ms // 1000 if watermark_ms > 0 else None
        events = st["buf"] + fresh
        ready = sorted((e for e in events if watermark is not None and e[0] <= watermark),
                       key=lambda e: (e[0], e[1]))
        waiting = [e for e in events if watermark is None or e[0] > watermark]
        st["buf"] = waiting
        st["timers"] = [ms for ms in st["timers"] if ms > watermark_ms]
        memo = st["memo"]
        out = []
        for e in ready:
            out.extend(self.pattern.step(memo, dict(zip(EVENT_FIELDS, e))))
        if watermark is not None:
            out.extend(self.pattern.expire(memo, watermark))
        if waiting:
            self._timer(st, min(e[0] for e in waiting))
        if not waiting and self.pattern.done(memo, watermark):
            self.state.clear()
        else:
            due = self.pattern.deadline(memo)
            if due is not None:
                self._timer(st, due)
            self.state.update((json.dumps(st),))
        key_text = "|".join("" if k is None else str(k) for k in key)
        for label, first_t, first_seq, last_t, last_seq, n, note in out:
            yield Row(key=key_text, label=label, first_t=first_t, first_seq=first_seq, last_t=last_t,
                      last_seq=last_seq, n=n, note=note,
                      event_ts=None if last_t is None else datetime.fromtimestamp(last_t, timezone.utc))

    def handleInputRows(self, key, rows, timerValues):
        fresh = [(int(r.t), int(r.seq), r.kind, r.a, r.b) for r in rows]
        yield from self._run(key, timerValues.getCurrentWatermarkInMs(), fresh)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._run(key, timerValues.getCurrentWatermarkInMs(), [])

    def close(self) -> None:
        pass


class OrderStatus(Pattern):
    """Four-way order outcome that is emitted early and revised.

    'timeout' is emitted once the watermark passes create + ``timeout``; a
    later pay revises it to 'paid_late'.  A pay with no create waits ``grace``
    seconds before 'pay_without_create' is emitted, and a later create revises
    it.  The last row per order is the order's status.
    """

    def __init__(self, timeout: int, grace: int):
        self.timeout, self.grace = timeout, grace

    def start(self):
        return {"c": None, "cs": None, "p": None, "ps": None, "sent": None, "last_t": None}

    def _status(self, m):
        c, p = m["c"], m["p"]
        if c is not None and p is not None:
            return "paid" if p < c + self.timeout else "paid_late"
        return None

    def _emit(self, m, status):
        if status is None or status == m["sent"]:
            return []
        m["sent"] = status
        return [(status, m["c"], m["cs"], m["p"], m["ps"], 1, None)]

    def step(self, memo, ev):
        if ev["kind"] == "create" and memo["c"] is None:
            memo["c"], memo["cs"] = ev["t"], ev["seq"]
        elif ev["kind"] == "pay" and memo["p"] is None:
            memo["p"], memo["ps"] = ev["t"], ev["seq"]
        memo["last_t"] = ev["t"]
        return self._emit(memo, self._status(memo))

    def expire(self, memo, watermark):
        if memo["c"] is not None and memo["p"] is None and watermark >= memo["c"] + self.timeout:
            return self._emit(memo, "timeout")
        if memo["p"] is not None and memo["c"] is None and watermark >= memo["p"] + self.grace:
            return self._emit(memo, "pay_without_create")
        return []

    def deadline(self, memo):
        if memo["sent"] is None and memo["c"] is not None:
            return memo["c"] + self.timeout
        if memo["sent"] is None and memo["p"] is not None:
            return memo["p"] + self.grace
        # settled for now: wake up once more when the state may go
        return None if memo["last_t"] is None else memo["last_t"] + self.timeout + self.grace

    def done(self, memo, watermark):
        # keep the order for a grace period after its last event so late revisions still find it
        return (memo["last_t"] is not None and watermark is not None
                and watermark >= memo["last_t"] + self.timeout + self.grace)


class OneToOne(Pattern):
    """Pairs the k-th pay of a key with its k-th receipt; each row is reported once.

    A pair is 'matched' if the receipt comes ``lower`` to ``upper`` seconds after the
    pay, otherwise both are unmatched.  A row whose partner can no longer come in
    time is reported at once, and only counted until its partner has passed by.
    That count is kept, or forgotten after ``remember`` seconds without a new row.
    """

    def __init__(self, lower: int, upper: int, remember: int | None = None):
        self.lower, self.upper, self.remember = lower, upper, remember

    def start(self):
        # the side that is ahead, its waiting rows, how many before them were reported, and its last time
        return {"side": None, "waiting": [], "reported": 0, "last_t": None}

    def _wait(self, memo):
        return self.upper if memo["side"] == "pay" else -self.lower

    def _alone(self, side, row):
        t, seq, note = row
        if side == "pay":
            return ("unmatched_pay", t, seq, None, None, 1, json.dumps([note, None]))
        return ("unmatched_receipt", None, None, t, seq, 1, json.dumps([None, note]))

    def step(self, memo, ev):
        side, row = ev["kind"], [ev["t"], ev["seq"], ev["a"]]
        if memo["side"] in (None, side):
            memo["side"], memo["last_t"] = side, ev["t"]
            memo["waiting"].append(row)
            return []
        if memo["reported"]:
            memo["reported"] -= 1
            out = [self._alone(side, row)]
        else:
            other = memo["waiting"].pop(0)
            pay, receipt = (row, other) if side == "pay" else (other, row)
            if self.lower <= receipt[0] - pay[0] <= self.upper:
                out = [("matched", *pay[:2], *receipt[:2], 1, json.dumps([pay[2], receipt[2]]))]
            else:
                out = [self._alone("pay", pay), self._alone("receipt", receipt)]
        if not memo["waiting"] and not memo["reported"]:
            memo.update(self.start())
        return out

    def expire(self, memo, watermark):
        out = []
        while memo["waiting"] and memo["waiting"][0][0] + self._wait(memo) < watermark:
            out.append(self._alone(memo["side"], memo["waiting"].pop(0)))
            memo["reported"] += 1
        if self.remember is not None and memo["reported"] and not memo["waiting"] and memo["last_t"] + self.remember < watermark:
            memo.update(self.start())
        return out

    def deadline(self, memo):
        if memo["waiting"]:
            return memo["waiting"][0][0] + self._wait(memo) + 1
        return memo["last_t"] + self.remember + 1 if memo["reported"] and self.remember is not None else None
