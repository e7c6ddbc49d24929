"""Live streaming jobs agree with the batch jobs on input that is never late.

Rows are written as several Parquet files and streamed one file per
micro-batch; the job is stopped halfway and resumed from its checkpoint.  A
final row far in the future moves the watermark past everything before it, so
every window and deadline of the real rows has closed.
"""

import datetime as dt
import os
import random
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shoplens.plans import ads, items, logins, orders
from shoplens.sources.behavior_feed import parse_feed
from shoplens.sources.schemas import AD_CLICK_LOG, BEHAVIOR_FEED, LOGIN_LOG, ORDER_LOG
from shoplens.streaming import alerts, live, processors
from shoplens.streaming.arrivals import final_counts, final_ranking
from shoplens.streaming.sinks import KeyedStore, read_batches
from shoplens.streaming.sources import log_stream

T0 = 1741000000
FAR = T0 + 10 * 86400


def write_files(spark, rows, schema, folder, parts, prefix="part"):
    size = max(1, len(rows) // parts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.parquet(f"{folder}/{prefix}{i:06d}")


def run_in_two_halves(spark, rows, schema, name, start_job, flush_row):
    """Stream rows in two runs of the same checkpoint; return the run folder."""
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/src"
    half = len(rows) // 2
    write_files(spark, rows[:half], schema, f"{src}", 3)
    start_job(log_stream(spark, f"{src}/*", name, max_files_per_trigger=1), base).awaitTermination()
    write_files(spark, rows[half:] + [flush_row], schema, src, 3, prefix="later")
    start_job(log_stream(spark, f"{src}/*", name, max_files_per_trigger=1), base).awaitTermination()
    return base


@pytest.fixture(scope="module")
def login_rows():
    rnd = random.Random(21)
    rows, t = [], T0
    for seq in range(400):
        t += rnd.choice([0, 1, 1, 2, 3, 7])
        rows.append((seq, rnd.randrange(4), "10.0.0.1", rnd.choice(["fail", "fail", "success", "FAIL"]), t))
    return rows


def test_login_alerts_live_match_batch(spark, login_rows):
    flush = (10_000, 99, "x", "success", FAR)
    avail = {"availableNow": True}

    def start(stream, base):
        return alerts.login_fail_consecutive_live(stream, f"{base}/out", f"{base}/ck", trigger=avail)

    base = run_in_two_halves(spark, login_rows, LOGIN_LOG, "login_log", start, flush)
    got = {(r.user_id, r.first_seq, r.last_seq) for r in spark.read.parquet(f"{base}/out").collect()}
    want_df = logins.login_fail_consecutive(spark.createDataFrame(login_rows, LOGIN_LOG))
    want = {(r.user_id, r.first_seq, r.last_seq) for r in want_df.collect()}
    assert got == want and want

    def start_bursts(stream, base):
        return alerts.login_fail_bursts_live(stream, f"{base}/out", f"{base}/ck", trigger=avail)

    base = run_in_two_halves(spark, login_rows, LOGIN_LOG, "login_log", start_bursts, flush)
    got = {(r.user_id, r.first_seq, r.last_seq, r.fail_count) for r in spark.read.parquet(f"{base}/out").collect()}
    want_df = logins.login_fail_bursts(spark.createDataFrame(login_rows, LOGIN_LOG))
    assert got == {(r.user_id, r.first_seq, r.last_seq, r.fail_count) for r in want_df.collect()}


def test_order_timeouts_live_match_batch(spark):
    rnd = random.Random(5)
    rows, t = [], T0
    for seq in range(300):
        t += rnd.choice([0, 10, 60, 200])
        rows.append((seq, rnd.randrange(40), rnd.choice(["create", "create", "pay", "refund"]),
                     f"tx{seq}", t))
    flush = (10_000, 999, "create", "", FAR)

    def start(stream, base):
        return alerts.order_pay_timeout_live(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True})

    base = run_in_two_halves(spark, rows, ORDER_LOG, "order_log", start, flush)
    got = read_batches(spark, f"{base}/out/paid").unionByName(read_batches(spark, f"{base}/out/timeout"))
    got = {(r.create_seq, r.result, r.pay_seq) for r in got.collect()}
    want = orders.order_pay_timeout(spark.createDataFrame(rows, ORDER_LOG))
    assert got == {(r.create_seq, r.result, r.pay_seq) for r in want.collect()}


def test_order_status_live_revisions_end_at_batch_status(spark):
    rnd = random.Random(8)
    events = []
    for order in range(60):
        base = T0 + order * 40
        kind = rnd.choice(["paid", "late", "timeout", "pay_only", "pay_first", "repeated"])
        if kind in ("paid", "late", "timeout", "repeated"):
            events.append((base, order, "create"))
        if kind == "paid":
            events.append((base + rnd.randrange(1, 900), order, "pay"))
        elif kind == "late":
            events.append((base + rnd.randrange(900, 1400), order, "pay"))
        elif kind == "pay_only":
            events.append((base, order, "pay"))
        elif kind == "pay_first":
            events += [(base, order, "pay"), (base + 30, order, "create")]
        elif kind == "repeated":
            events += [(base + 5, order, "create"), (base + 600, order, "pay"), (base + 700, order, "pay")]
        if rnd.random() < 0.3:
            events.append((base + 50, order, "refund"))
    events.sort()
    rows, last = [], 0
    for seq, (t, order, kind) in enumerate(events):
        last = max(t, last + 1)  # strictly rising times, so no row is ever behind the watermark
        rows.append((seq, order, kind, "", last))
    flush = (10_000, 999, "create", "", FAR)

    def start(stream, base):
        return alerts.order_status_live(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True})

    base = run_in_two_halves(spark, rows, ORDER_LOG, "order_log", start, flush)
    final, emitted = {}, {}
    for r in spark.read.parquet(f"{base}/out").collect():
        emitted[r.order_id] = emitted.get(r.order_id, 0) + 1
        # each revision adds the missing create or pay, so the fullest row is the last one
        known = (r.create_ts is not None) + (r.pay_ts is not None)
        if r.order_id not in final or known > final[r.order_id][0]:
            final[r.order_id] = (known, (r.order_id, r.status, r.create_ts, r.pay_ts))
    got = {v[1] for k, v in final.items() if k != 999}
    want = orders.order_status(spark.createDataFrame(rows, ORDER_LOG))
    assert got == {(r.order_id, r.status, r.create_ts, r.pay_ts) for r in want.collect()}
    assert {s for _, s, _, _ in got} == {"paid", "paid_late", "timeout", "pay_without_create"}
    assert max(emitted.values()) == 2  # some timeouts or lone pays were emitted and then revised


def test_click_cap_live_match_batch(spark):
    rows, seq = [], 0
    for i in range(260):
        seq += 1
        rows.append((seq, 1 + i % 2, 7, "p", "c", T0 + i * 30))
    flush = (10_000, 5, 5, "p", "c", FAR)

    def start(stream, base):
        return alerts.click_cap_live(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True})

    base = run_in_two_halves(spark, rows, AD_CLICK_LOG, "ad_click_log", start, flush)
    got_acc = {r.seq for r in read_batches(spark, f"{base}/out/accepted").collect()}
    got_warn = {(r.user_id, r.warning_seq) for r in read_batches(spark, f"{base}/out/warnings").collect()}
    # with no allowed delay the far-future row is itself released and accepted
    accepted, warnings = ads.ad_click_cap(spark.createDataFrame(rows + [flush], AD_CLICK_LOG))
    assert got_acc == {r.seq for r in accepted.collect()}
    assert got_warn == {(r.user_id, r.warning_seq) for r in warnings.collect()} and got_warn


def test_late_rows_side_output(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    batches = [[(1, 1, "a", "fail", T0 + 100)], [(2, 1, "a", "fail", T0 + 90), (3, 1, "a", "fail", T0 + 98)]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, LOGIN_LOG).coalesce(1).write.parquet(f"{base}/src/p{i}")
    stream = log_stream(spark, f"{base}/src/*", "login_log", max_files_per_trigger=1)
    alerts.late_rows_live(stream, "epoch_s", 3, f"{base}/late", f"{base}/ck",
                          trigger={"availableNow": True}).awaitTermination()
    late = {r.seq for r in read_batches(spark, f"{base}/late/rows").collect()}
    assert late == {2}
    assert os.path.isdir(f"{base}/late/_maxima")


def test_marketing_live_store_matches_batch(spark):
    from shoplens.plans import marketing
    from shoplens.sources.schemas import MARKETING_EVENTS
    from shoplens.streaming.live import MARKETING, marketing_live

    rnd = random.Random(13)
    rows, t = [], T0 * 1000
    for _ in range(300):
        t += rnd.choice([0, 700, 2000, 9000])
        rows.append((rnd.randrange(50), rnd.choice(["Click", "INSTALL", "UNINSTALL", "UNINSTALL "]),
                     rnd.choice(["wechat", "weibo", None]), t))
    base = tempfile.mkdtemp(prefix="stream-")
    write_files(spark, rows, MARKETING_EVENTS, f"{base}/src", 5)
    stream = log_stream(spark, f"{base}/src/*", "marketing_events", max_files_per_trigger=1)
    minute = replace(MARKETING, size=60_000)
    marketing_live(stream, f"{base}/out", f"{base}/ck", minute, trigger={"availableNow": True}).awaitTermination()
    got = final_counts(f"{base}/out", spark, minute)
    got = {(r.window_end, r.channel, r.behavior, r.event_count) for r in got.collect()}
    want = marketing.marketing_by_channel(spark.createDataFrame(rows, MARKETING_EVENTS), 60_000, 5_000)
    assert got == {(r.window_end, r.channel, r.behavior, r.event_count) for r in want.collect()}


def test_hot_pages_live_matches_batch_and_routes_late_lines(spark):
    from shoplens.plans import pages
    from shoplens.sources.schemas import ACCESS_LOG
    from shoplens.streaming.live import HOT_PAGES, hot_pages_live

    fmt = "%d/%m/%Y:%H:%M:%S"

    def line(t, url):
        return f"10.0.0.{t % 7} - - {dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime(fmt)} +0000 GET {url}"

    rnd = random.Random(17)
    rows, t = [], T0
    for seq in range(240):
        t += rnd.choice([0, 1, 4, 9])
        rows.append((seq, line(t, rnd.choice(["/a", "/b", "/c", "/d", "/s.css"]))))
    rows.append((500, "garbage line"))
    rows.append((501, line(T0 + 5000, "/flush")))
    late_row = (502, line(T0 + 10, "/a"))
    base = tempfile.mkdtemp(prefix="stream-")
    write_files(spark, rows, ACCESS_LOG, f"{base}/src", 4)
    write_files(spark, [late_row], ACCESS_LOG, f"{base}/src", 1, prefix="zlate")
    stream = log_stream(spark, f"{base}/src/*", "access_log", max_files_per_trigger=1)
    hot_pages_live(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True}).awaitTermination()
    got = final_ranking(f"{base}/out", spark, HOT_PAGES)
    got = {(r.window_end, r.rank, r.url, r.view_count) for r in got.collect()}
    want = pages.hot_pages(spark.createDataFrame(rows + [late_row], ACCESS_LOG))
    assert got == {(r.window_end, r.rank, r.url, r.view_count) for r in want.collect()}
    assert {r.seq for r in read_batches(spark, f"{base}/out/late").collect()} == {502}
    assert {r.seq for r in spark.read.parquet(f"{base}/out/quarantine").collect()} == {500}


def test_hot_items_changelog_nets_to_batch_ranking(spark):
    from pyspark.sql import functions as F

    from shoplens.plans import items
    from shoplens.sources.behavior_feed import parse_feed
    from shoplens.streaming.live import HOT_ITEMS, hot_items_changelog_live

    rnd = random.Random(29)
    rows, t = [], T0
    for off in range(500):
        t += rnd.choice([0, 5, 30, 90])
        kind = rnd.choice(["pv", "pv", "pv", "cart"])
        value = f"{rnd.randrange(9)},{rnd.choice([1, 2, 3, 4, 5, 6, 7, 8])},3,{kind},{t}"
        rows.append((off, 0, dt.datetime.fromtimestamp(t, dt.timezone.utc), value))
    rows.insert(250, (900, 0, dt.datetime.fromtimestamp(T0, dt.timezone.utc), "not,a,message"))

    def start(stream, base):
        return hot_items_changelog_live(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True})

    flush = (1000, 0, dt.datetime.fromtimestamp(FAR, dt.timezone.utc), f"1,99,3,pv,{FAR}")
    base = run_in_two_halves(spark, rows, BEHAVIOR_FEED, "behavior_feed", start, flush)
    log = read_batches(spark, f"{base}/out/changes").where("op <> '='").collect()
    assert {r.op for r in log} == {"+", "-"} and len({r.batch_id for r in log}) > 2
    net = {}
    for r in log:
        row = (r.window_end, r.rank, r.item_id, r.view_count)
        net[row] = net.get(row, 0) + (1 if r.op == "+" else -1)
    assert set(net.values()) <= {0, 1}
    got = {row for row, k in net.items() if k == 1}
    ranking = final_ranking(f"{base}/out", spark, HOT_ITEMS)
    assert got == {(r.window_end, r.rank, r.item_id, r.view_count) for r in ranking.collect()}
    feed = spark.createDataFrame(rows + [flush], BEHAVIOR_FEED)
    actions = parse_feed(feed).where(F.col("valid"))
    assert got == {(r.window_end, r.rank, r.item_id, r.view_count) for r in items.hot_items(actions).collect()}


def test_province_counts_live_chain_matches_batch(spark):
    from shoplens.streaming.alerts import ad_clicks_by_province_live

    rnd = random.Random(23)
    rows, t = [], T0
    for seq in range(400):
        t += rnd.choice([0, 5, 30, 120])
        user = 1 if seq % 3 else rnd.randrange(2, 6)
        rows.append((seq, user, 7, rnd.choice(["north", "south", None]), "c", t))
    flush = (10_000, 99, 99, "north", "c", FAR)
    base = tempfile.mkdtemp(prefix="stream-")
    write_files(spark, rows + [flush], AD_CLICK_LOG, f"{base}/src", 4)
    stream = log_stream(spark, f"{base}/src/*", "ad_click_log", max_files_per_trigger=1)
    for q in ad_clicks_by_province_live(stream, f"{base}/out", f"{base}/ck", limit=100,
                                        trigger={"availableNow": True}):
        q.awaitTermination()
    got = {(r.window_end, r.province, r.click_count) for r in spark.read.parquet(f"{base}/out/provinces").collect()}
    want = ads.ad_clicks_by_province(spark.createDataFrame(rows, AD_CLICK_LOG), limit=100)
    assert got == {(r.window_end, r.province, r.click_count) for r in want.collect()}
    assert read_batches(spark, f"{base}/out/cap/warnings").count() == 1


def test_late_marketing_events_count_in_windows_still_open(spark):
    from shoplens.sources.schemas import MARKETING_EVENTS
    from shoplens.streaming.live import MARKETING, marketing_live

    batches = [[0, 20, 40], [45, 22, 90], [95, 41, 27]]
    base = tempfile.mkdtemp(prefix="stream-")
    want, newest = {}, None
    for seconds in batches:
        for s in seconds:
            for end in range(s // 5 * 5 + 5, s // 5 * 5 + 65, 5):
                if newest is None or end > newest:
                    want[end] = want.get(end, 0) + 1
        newest = max(seconds) if newest is None else max(newest, *seconds)
    rows = [(1, "Click", "wechat", (T0 + s) * 1000) for seconds in batches for s in seconds]
    write_files(spark, rows, MARKETING_EVENTS, f"{base}/src", 3)
    stream = log_stream(spark, f"{base}/src/*", "marketing_events", max_files_per_trigger=1)
    minute = replace(MARKETING, size=60_000)
    marketing_live(stream, f"{base}/out", f"{base}/ck", minute, trigger={"availableNow": True}).awaitTermination()
    got = final_counts(f"{base}/out", spark, minute)
    got = got.select(F.unix_seconds("window_end").alias("end"), "event_count").collect()
    assert {r.end - T0: r.event_count for r in got} == want


def test_keyed_store_snapshot_replaces_rows_with_null_keys(spark):
    base = tempfile.mkdtemp(prefix="store-")
    store = KeyedStore(f"{base}/s", ["k", "c"], snapshot_every=2)
    for batch_id in range(5):
        store.upsert(spark.createDataFrame([(1, None, batch_id)], "k int, c string, v int"), batch_id)
    raw = read_batches(spark, f"{base}/s").where("batch_id = 4").collect()
    assert [(r.k, r.c, r.v) for r in raw] == [(1, None, 4)]
    only = spark.createDataFrame([(1, None)], "k int, c string")
    assert [r.v for r in store.read(spark, only=only).collect()] == [4]


def test_keyed_store_snapshots_read_like_the_full_history(spark):
    rnd = random.Random(3)
    base = tempfile.mkdtemp(prefix="store-")
    store = KeyedStore(f"{base}/s", ["k"], snapshot_every=3)
    want, history = {}, []
    for batch_id in range(11):
        rows = [(k, batch_id * 100 + k) for k in rnd.sample(range(12), rnd.randrange(0, 5))]
        frame = spark.createDataFrame(rows, "k int, v int")
        store.upsert(frame, batch_id)
        if batch_id == 6:
            store.upsert(frame, batch_id)  # a replayed snapshot batch writes the same content
        history.append(dict(want))
        want.update(dict(rows))
        assert {(r.k, r.v) for r in store.read(spark).collect()} == set(want.items())
    for batch_id in (1, 3, 4, 7, 10):
        seen = store.read(spark, before_batch=batch_id)
        assert {(r.k, r.v) for r in seen.collect()} == set(history[batch_id].items())
    # snapshot folders hold the whole content, so ignoring them as snapshots changes nothing
    plain = KeyedStore(f"{base}/s", ["k"])
    assert {(r.k, r.v) for r in plain.read(spark).collect()} == set(want.items())
    snapshot_9 = read_batches(spark, f"{base}/s").where("batch_id = 9")
    assert {(r.k, r.v) for r in snapshot_9.collect()} == set(history[10].items())


def test_live_reconciliation_is_one_to_one(spark):
    """Transaction ids that repeat, over a restart; every row whose wait has ended appears once, as in batch."""
    from shoplens.plans import payments
    from shoplens.sources.schemas import RECEIPT_LOG

    rnd = random.Random(31)
    pays, receipts, t = [], [], T0
    for seq in range(240):
        t += rnd.choice([0, 1, 2, 5])
        pays.append((seq, seq + 1000, "pay", f"tx{rnd.randrange(40)}", t))
        receipts.append((seq, f"tx{rnd.randrange(40)}" if seq % 3 else pays[-1][3], rnd.choice(["wechat", None]), t + rnd.randint(-6, 5)))
    receipts.sort(key=lambda r: (r[3], r[0]))
    base = tempfile.mkdtemp(prefix="stream-")
    for half, flush in ((0, []), (1, [1])):
        part = slice(half * 120, half * 120 + 120)
        write_files(spark, pays[part] + [(9999, 1, "create", "", FAR) for _ in flush] + [(9998, 2, "pay", "end", FAR) for _ in flush], ORDER_LOG, f"{base}/orders", 1, prefix=f"h{half}-")
        write_files(spark, receipts[part] + [(9999, "last", None, FAR) for _ in flush], RECEIPT_LOG, f"{base}/receipts", 1, prefix=f"h{half}-")
        alerts.tx_pay_reconcile_live(
            log_stream(spark, f"{base}/orders/*", "order_log"), log_stream(spark, f"{base}/receipts/*", "receipt_log"),
            f"{base}/out", f"{base}/ck", trigger={"availableNow": True}).awaitTermination()
    columns = [*payments.COLUMNS, "outcome"]
    got = [tuple(r) for o in payments.OUTCOMES for r in read_batches(spark, f"{base}/out/{o}").select(columns).collect()]
    want = payments.tx_pay_reconcile(spark.createDataFrame(pays, ORDER_LOG), spark.createDataFrame(receipts, RECEIPT_LOG))
    want = [tuple(r) for r in want.select(columns).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert {r[-1] for r in want} == set(payments.OUTCOMES)


def test_a_receipt_days_late_meets_its_own_pay():
    """Made-up events: the second pay is matched with its own receipt, not with the late one of the first."""
    pairs = processors.OneToOne(-5, 3)
    memo, out, day = pairs.start(), [], 86_400
    for t, kind, seq in [(0, "pay", 1), (2 * day, "receipt", 1), (2 * day + 60, "pay", 2), (2 * day + 61, "receipt", 2)]:
        out += pairs.expire(memo, t) + pairs.step(memo, {"t": t, "seq": seq, "kind": kind, "a": None})
    assert [r[0] for r in out] == ["unmatched_pay", "unmatched_receipt", "matched"]
    assert memo == pairs.start()


def test_file_stream_ranks_the_last_windows_too(spark, sf_small):
    from shoplens.plans import items, streams

    assert sorted(streams.hot_items_from_file_stream_job(spark, sf_small).collect()) == sorted(
        items.hot_items_job(spark, sf_small).collect())


def _hot_items(stream, out, ck, trigger):
    ranking, quarantine = live.hot_items_live(stream, out, ck, trigger=trigger)
    quarantine.awaitTermination()
    return ranking


def test_login_pairs_live_match_batch(spark, login_rows):
    def start(stream, base):
        return alerts.login_fail_pairs_live(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True})

    base = run_in_two_halves(spark, login_rows, LOGIN_LOG, "login_log", start, (10_000, 99, "x", "success", FAR))
    want = logins.login_fail_pairs(spark.createDataFrame(login_rows, LOGIN_LOG))
    got = spark.read.parquet(f"{base}/out").select(want.columns)
    assert sorted(got.collect()) == sorted(want.collect()) and want.count() > 0
