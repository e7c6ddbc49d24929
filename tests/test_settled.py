"""Live order outcomes and reconciliation: whole micro-batches settle as event by event."""

import random
import tempfile

from shoplens.plans import payments
from shoplens.sources.schemas import ORDER_LOG, RECEIPT_LOG
from shoplens.streaming import alerts, processors, settled
from shoplens.streaming.sinks import read_batches
from shoplens.streaming.sources import log_stream

T0 = 1741000000
NOW = {"availableNow": True}


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_no_order_costs_a_call_of_its_own(spark):
    """Orders are settled by grouping, so there is no keyed state operator that is called order by order."""
    base = tempfile.mkdtemp(prefix="settled-")
    land(spark, [(1, 1, "create", "", T0), (2, 1, "pay", "a", T0 + 5), (3, 2, "create", "", T0), (4, 3, "create", "", T0 + 2000)], ORDER_LOG, f"{base}/orders")
    query = alerts.order_status_live(log_stream(spark, f"{base}/orders", "order_log"), f"{base}/out", f"{base}/ck", trigger=NOW)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert {(r.order_id, r.status) for r in spark.read.parquet(f"{base}/out").collect()} == {(1, "paid"), (2, "timeout")}


def test_reconciliation_over_many_batches_settles_as_event_by_event(spark, monkeypatch):
    """Made-up transactions with late partners; the counts of reported rows live through a snapshot."""
    monkeypatch.setattr(settled, "SNAPSHOT_EVERY", 2)
    rnd = random.Random(3)
    base, events, t = tempfile.mkdtemp(prefix="settled-"), [], T0
    for batch in range(5):
        rows = []
        for _ in range(24):
            t += rnd.choice([0, 1, 3, 9])
            rows.append((t, len(events) + len(rows), rnd.choice(["pay", "receipt"]), f"tx{rnd.randrange(5)}"))
        t += 40  # no row of the next batch is late
        rows += [(t, 1000 + 2 * batch, "pay", f"end{batch}"), (t, 1001 + 2 * batch, "receipt", f"end{batch}")]
        t += 1
        events += rows
        land(spark, [(s, s, "pay", tx, at) for at, s, kind, tx in rows if kind == "pay"], ORDER_LOG, f"{base}/orders")
        land(spark, [(s, tx, "wechat", at) for at, s, kind, tx in rows if kind == "receipt"], RECEIPT_LOG, f"{base}/receipts")
        query = alerts.tx_pay_reconcile_live(
            log_stream(spark, f"{base}/orders", "order_log"), log_stream(spark, f"{base}/receipts", "receipt_log"),
            f"{base}/out", f"{base}/ck", trigger=NOW)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]  # no call per transaction
    pattern, memos, want = processors.OneToOne(-5, 3), {}, set()
    for at, seq, kind, tx in sorted(events):
        if at > t - 11:  # still ahead of the watermark
            continue
        memo = memos.setdefault(tx, pattern.start())
        want |= {(r[0], tx, r[2], r[4]) for r in pattern.step(memo, {"t": at, "seq": seq, "kind": kind, "a": None})}
    for tx, memo in memos.items():
        want |= {(r[0], tx, r[2], r[4]) for r in pattern.expire(memo, t - 11)}
    got = [(o, r.tx_id, r.pay_seq, r.receipt_seq) for o in payments.OUTCOMES for r in read_batches(spark, f"{base}/out/{o}").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[0] for r in want} == set(payments.OUTCOMES)
