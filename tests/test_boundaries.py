"""Edge cases of each job on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans import ads, items, logins, orders, pages, payments
from shoplens.sources.access_log import parse_access_log
from shoplens.sources.behavior_feed import parse_behavior_feed
from shoplens.sources.schemas import ACCESS_LOG, AD_CLICK_LOG, BEHAVIOR_FEED, LOGIN_LOG, ORDER_LOG, RECEIPT_LOG
from shoplens.sources.schemas import USER_BEHAVIOR

T0 = 1741000200  # 2025-03-03 11:10:00 UTC, a multiple of 300 s


def ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)


def test_feed_parser_flags_bad_messages(spark):
    # Invented broker messages, one per parsing rule.
    values = ["1,2,3,pv,1741000000", "1,2,3,pv,1741000000,extra", "1,2,3,pv", "u123,2,3,pv,1741000000",
              "", " 1,2,3,pv,1741000000", "1,2,3,pv,2025-03-03", "1,2,3,pv,1741000000000000",
              "+7,-2,3,buy,1741000000", "1,2,99999999999,pv,1741000000", "1,2,3, pv ,1741000000"]
    rows = [(i, 0, dt.datetime(2025, 3, 3), v) for i, v in enumerate(values)]
    out = {r.msg_offset: r for r in parse_behavior_feed(spark.createDataFrame(rows, BEHAVIOR_FEED)).collect()}
    assert [out[i].valid for i in range(len(values))] == [True, True, False, False, False, False, False, False,
                                                            True, False, True]
    assert out[8].user_id == 7 and out[8].item_id == -2
    assert out[10].behavior == " pv "
    assert out[2].user_id is None and out[2].ts is None
    assert out[0].ts == ts(1741000000)


def test_access_log_parser(spark):
    # Invented log lines: valid, extra fields, impossible date, other layout, short, empty, double space.
    lines = ["10.0.0.1 - - 03/03/2025:00:02:45 +0000 GET /p/1",
             "10.0.0.1 - - 03/03/2025:00:02:45 +0000 GET /p/1 HTTP/1.1 200 512",
             "10.0.0.1 - - 35/13/2025:25:61:00 +0000 GET /p/1",
             "10.0.0.1 - - 2025-03-03T00:02:45 +0000 GET /p/1",
             "10.0.0.1 - - 03/03/2025:00:02:45 +0000 GET",
             "",
             "10.0.0.1 -  - 03/03/2025:00:02:45 +0000 GET /p/1"]
    rows = [(i, line) for i, line in enumerate(lines)]
    out = {r.seq: r for r in parse_access_log(spark.createDataFrame(rows, ACCESS_LOG)).collect()}
    assert [out[i].valid for i in range(len(lines))] == [True, True, False, False, False, False, False]
    assert out[1].url == "/p/1" and out[1].method == "GET" and out[1].user_id == "-"


def test_static_url_filter_and_ranking_ties(spark):
    urls = ["/a.css", "/f.ico", "/x.js", "/y.png", "/a.css?v=1", "/A.PNG", "/a.json", "/js", "/js", "/b"]
    rows = [(i, f"10.0.0.1 - - 03/03/2025:11:10:00 +0000 GET {u}") for i, u in enumerate(urls)]
    ranked = pages.hot_pages(spark.createDataFrame(rows, ACCESS_LOG)).where(
        F.col("window_end") == ts(T0 + 5)).collect()
    assert [(r.rank, r.url, r.view_count) for r in ranked] == [(1, "/js", 2), (2, "/A.PNG", 1), (3, "/a.css?v=1", 1)]


def test_late_request_goes_to_late_rows(spark):
    base = "10.0.0.1 - - {} +0000 GET /p"
    fmt = "%d/%m/%Y:%H:%M:%S"
    times = [T0, T0 + 700, T0 + 10, T0 + 2000, T0 + 2000 - 659, T0 + 2000 - 662]
    rows = [(i, base.format(ts(t).strftime(fmt))) for i, t in enumerate(times)]
    late = pages.hot_pages_late_rows(spark.createDataFrame(rows, ACCESS_LOG)).collect()
    # a line is late once its watermark is >= floor(t/5)*5 + 660: row 2 meets T0 + 699,
    # rows 4 and 5 meet T0 + 1999 and only row 5 is old enough
    assert sorted(r.seq for r in late) == [2, 5]
    assert {r.seq: r.watermark for r in late}[5] == ts(T0 + 1999)


def test_hot_items_window_edges(spark):
    rows = [(1, 10, 1, "pv", T0), (1, 11, 1, "pv", T0 - 1), (1, 10, 1, "PV", T0), (1, 12, 1, "pv", None)]
    got = items.hot_items(spark.createDataFrame(rows, USER_BEHAVIOR)).collect()
    ends = {r.window_end for r in got if r.item_id == 10}
    # a view exactly at a window end belongs to the next 12 windows only
    assert min(ends) == ts(T0 + 300) and max(ends) == ts(T0 + 3600)
    assert all(r.item_id in (10, 11) for r in got)


def test_click_cap_limits_and_day_reset(spark):
    day_start = 1741017600  # 2025-03-03 16:00 UTC = 2025-03-04 00:00 at UTC+8
    rows = [(i, 1, 7, "p", "c", day_start - 200 + i) for i in range(102)]
    rows += [(1000 + i, 1, 7, "p", "c", day_start + i) for i in range(3)]
    rows += [(2000 + i, 1, 8, "p", "c", day_start - 300) for i in range(101)]
    clicks = spark.createDataFrame(rows, AD_CLICK_LOG)
    accepted, warnings = ads.ad_click_cap(clicks)
    per_group = {(r.ad_id, r.day): r["count"] for r in accepted.groupBy("ad_id", "day").count().collect()}
    assert per_group == {(7, dt.date(2025, 3, 3)): 100, (7, dt.date(2025, 3, 4)): 3, (8, dt.date(2025, 3, 3)): 100}
    warned = {(r.ad_id, r.warning_seq, r.message) for r in warnings.collect()}
    assert warned == {(7, 100, "click over 100 times"), (8, 2100, "click over 100 times")}
    summary = {(r.ad_id, r.day): (r.clicks, r.accepted, r.dropped) for r in ads.ad_click_cap_summary(clicks).collect()}
    assert summary[(7, dt.date(2025, 3, 3))] == (102, 100, 2)


def test_login_patterns(spark):
    # user 1: fails at 0, 2 (pair), 4 (pair), success, fail 7, fail 12 (gap 5)
    # user 2: four failures within 4 s (two triple matches), user 3: equal timestamps,
    # user 4: three failures within 2 s
    rows = [(1, 1, "a", "fail", T0), (2, 1, "a", "fail", T0 + 2), (3, 1, "a", "fail", T0 + 4),
            (4, 1, "a", "success", T0 + 5), (5, 1, "a", "fail", T0 + 7), (6, 1, "a", "fail", T0 + 12),
            (10, 2, "b", "fail", T0), (11, 2, "b", "fail", T0 + 1), (12, 2, "b", "fail", T0 + 3),
            (13, 2, "b", "fail", T0 + 4), (20, 3, "c", "fail", T0), (21, 3, "c", "fail", T0),
            (22, 3, "c", "FAIL", T0), (30, 4, "d", "fail", T0), (31, 4, "d", "fail", T0 + 1),
            (32, 4, "d", "fail", T0 + 2)]
    log = spark.createDataFrame(rows, LOGIN_LOG)
    pairs = {(r.first_seq, r.last_seq) for r in logins.login_fail_pairs(log).collect()}
    assert pairs == {(1, 2), (2, 3), (10, 11), (11, 12), (12, 13), (20, 21), (30, 31), (31, 32)}
    triples = {(r.first_seq, r.last_seq) for r in logins.login_fail_consecutive(log).collect()}
    assert triples == {(1, 3), (10, 12), (11, 13), (30, 32)}
    strict = {(r.first_seq, r.last_seq) for r in logins.login_fail_strict_sequence(log).collect()}
    # user 2's triples span exactly 3 s, which is not under the 3 s limit
    assert strict == {(30, 32)}
    bursts = {(r.first_seq, r.last_seq, r.fail_count, r.message) for r in logins.login_fail_bursts(log).collect()}
    assert bursts == {(1, 2, 2, "login fail in 2s for 2 times"), (10, 11, 2, "login fail in 2s for 2 times"),
                      (12, 13, 2, "login fail in 2s for 2 times"), (30, 32, 3, "login fail in 2s for 3 times")}
    # user 3's burst is cancelled: 'FAIL' is a non-failure inside the deadline


def test_order_outcomes(spark):
    rows = [(1, 100, "create", "", T0), (2, 100, "pay", "t1", T0 + 899),
            (3, 101, "create", "", T0), (4, 101, "pay", "t2", T0 + 900),
            (5, 102, "pay", "t3", T0 - 5), (6, 102, "create", "", T0),
            (7, 103, "pay", "t4", T0), (8, 104, "create", "", T0), (9, 104, "create", "", T0),
            (10, 105, "create", "", T0), (11, 105, "pay", "", T0)]
    log = spark.createDataFrame(rows, ORDER_LOG)
    status = {r.order_id: r.status for r in orders.order_status(log).collect()}
    assert status == {100: "paid", 101: "paid_late", 102: "paid", 103: "pay_without_create", 104: "timeout",
                      105: "paid"}
    timeouts = {r.create_seq: (r.result, r.pay_seq, r.result_ts) for r in orders.order_pay_timeout(log).collect()}
    assert timeouts[1] == ("paid", 2, ts(T0 + 899))
    assert timeouts[3] == ("timeout", None, ts(T0 + 900))
    assert timeouts[6][0] == "timeout" and timeouts[8][0] == "timeout" and timeouts[9][0] == "timeout"
    assert timeouts[10] == ("paid", 11, ts(T0))
    assert 7 not in timeouts


def test_reconciliation_offsets_and_duplicates(spark):
    offsets = [-6, -5, -4, -3, 3, 4, 5, 6]
    order_rows = [(i, 200 + i, "pay", f"tx{i}", T0) for i in range(len(offsets))]
    receipt_rows = [(100 + i, f"tx{i}", "alipay", T0 + off) for i, off in enumerate(offsets)]
    order_rows += [(50, 300, "pay", "dup", T0), (51, 301, "pay", "dup", T0 + 1)]
    receipt_rows += [(150, "dup", "wechat", T0 + 1), (151, "dup", "wechat", T0 + 1), (152, "dup", "wechat", T0 + 2)]
    orders_df = spark.createDataFrame(order_rows, ORDER_LOG)
    receipts_df = spark.createDataFrame(receipt_rows, RECEIPT_LOG)
    match = {(r.tx_id, r.receipt_seq) for r in payments.tx_pay_match(orders_df, receipts_df).collect()}
    assert {m for m in match if m[0] != "dup"} == {("tx3", 103), ("tx4", 104), ("tx5", 105), ("tx6", 106)}
    assert {m for m in match if m[0] == "dup"} == {("dup", 150), ("dup", 151), ("dup", 152)}
    assert payments.tx_pay_match(orders_df, receipts_df).where("tx_id = 'dup'").count() == 6
    rec = payments.tx_pay_reconcile(orders_df, receipts_df).collect()
    matched = {(r.tx_id, r.pay_seq, r.receipt_seq) for r in rec if r.outcome == "matched"}
    assert {m for m in matched if m[0] != "dup"} == {("tx1", 1, 101), ("tx2", 2, 102), ("tx3", 3, 103),
                                                     ("tx4", 4, 104)}
    assert {m for m in matched if m[0] == "dup"} == {("dup", 50, 150), ("dup", 51, 151)}
    unmatched = sorted((r.outcome, r.receipt_seq or r.pay_seq) for r in rec if r.outcome != "matched")
    assert ("unmatched_receipt", 152) in unmatched and ("unmatched_pay", 0) in unmatched
    assert len(rec) == len(order_rows) + len(receipt_rows) - len(matched)


def test_numbers_with_a_line_break_are_rejected(spark):
    from shoplens.functions.text import strict_long

    texts = ["12", "-3", "12\n", "12\r", "12\r\n", " 12", "", "1.0", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strict_long(df.t)).collect()] == [12, -3] + [None] * 7


def test_order_state_has_a_last_deadline_at_which_it_is_done():
    from shoplens.streaming.processors import OrderStatus

    order = OrderStatus(timeout=900, grace=3600)
    for events in ([("create", 0), ("pay", 10)], [("create", 0)], [("pay", 5)], [("create", 0), ("pay", 1000)]):
        memo, seen = order.start(), []
        for seq, (kind, t) in enumerate(events):
            order.expire(memo, t)
            order.step(memo, {"kind": kind, "t": t, "seq": seq})
        while not seen or not order.done(memo, seen[-1]):
            due = order.deadline(memo)
            assert due is not None and (not seen or due > seen[-1])
            seen.append(due)
            order.expire(memo, due)


def test_durations():
    from shoplens.functions.time import duration_seconds

    assert [duration_seconds(d) for d in ("10 seconds", "1 minute", "5 minutes", "2 hours")] == [10, 60, 300, 7200]
