"""Operators checked against brute-force Python on small generated rows.

Time blocks and arrival ranges are set tiny here so that nearly every pattern
crosses a block boundary, which is where the skew-safe plans could go wrong.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.functions.text import offset_hash
from shoplens.operators.followed_by import next_target
from shoplens.operators.joins import band_join, numbered, pair_in_order
from shoplens.operators.lateness import arrival_watermark
from shoplens.operators.ranking import top_n
from shoplens.operators.sequences import anchored_bursts, carry_forward, entry_states, strict_runs
from shoplens.operators.windows import cover_counts, hopping_counts, top_of_runs


def events(seed, n=300, keys=4, span=60, states=("fail", "fail", "success")):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        rows.append((rnd.randrange(keys), rnd.randrange(span), seq * 7 + rnd.randrange(3), rnd.choice(states)))
    return rows


def test_offset_hash_known_values(spark):
    df = spark.createDataFrame([(543462,), (9223372036854775807,), (-5,), (0,)], "u bigint")
    got = {r.u: r.h for r in df.select("u", offset_hash(F.col("u")).alias("h")).collect()}

    def brute(u):
        h = 0
        for c in str(u):
            h = (h * 61 + ord(c)) % (1 << 29)
        return h

    assert got[543462] == 398203944
    assert got[9223372036854775807] == 206843804
    assert got[-5] == brute(-5) and got[0] == brute(0)


@pytest.mark.parametrize("size,slide", [(12, 3), (20, 5), (6, 6)])
def test_hopping_counts_plans_agree(spark, size, slide):
    rnd = random.Random(size * 100 + slide)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(-40, 200), rnd.choice([None, rnd.randrange(0, 60)]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t bigint, cut bigint")
    want = defaultdict(int)
    for k, t, cut in rows:
        pane = t // slide
        for pe in range(pane + 1, pane + size // slide + 1):
            if cut is None or pe >= cut:
                want[(k, pe * slide)] += 1
    for method in ("explode", "sweep"):
        got = hopping_counts(df, ["k"], "t", size, slide, first_end_pane=F.col("cut"), method=method).collect()
        assert {(r.k, r.end): r["count"] for r in got} == dict(want), method


def test_cover_counts_small_blocks(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(200):
        a = rnd.randrange(-30, 100)
        rows.append((rnd.randrange(3), a, a + rnd.randrange(0, 25)))
    df = spark.createDataFrame(rows, "k int, f bigint, l bigint")
    want = defaultdict(int)
    for k, f, last in rows:
        for p in range(f, last + 1):
            want[(k, p)] += 1
    got = cover_counts(df, ["k"], "f", "l", block=7).collect()
    assert {(r.k, r.point): r["count"] for r in got} == dict(want)


def test_top_of_runs_keeps_every_point_s_first_rows(spark):
    """Made-up runs with many ties: ranked whole, and after all that can't be first are gone."""
    rnd = random.Random(4)
    starts = [rnd.randrange(-40, 60) for _ in range(600)]
    runs = spark.createDataFrame([(i, rnd.randrange(1, 9), a, a + rnd.randrange(20)) for i, a in enumerate(starts)], "k int, n int, first bigint, last bigint")
    order = [F.col("n").desc(), F.col("k")]
    every = runs.select("k", "n", F.explode(F.sequence("first", "last")).alias("point"))
    left = top_of_runs(runs, order, 3, longest=20)
    assert left.count() < every.count() / 3
    want = {(r.point, r.rank, r.k, r.n) for r in top_n(every, ["point"], order, 3).collect()}
    assert {(r.point, r.rank, r.k, r.n) for r in top_n(left, ["point"], order, 3).collect()} == want


def test_arrival_watermark_matches_running_max(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(500):
        arrival = i // 3  # ties in the first order column
        valid = rnd.random() > 0.1
        rows.append((arrival, i, rnd.randrange(0, 1000) if rnd.random() > 0.05 else None, valid))
    df = spark.createDataFrame(rows, "arr bigint, pos bigint, ev bigint, ok boolean")
    got = arrival_watermark(df, ["arr", "pos"], "ev", delay=2, counts=F.col("ok"), width=37)
    got = {r.pos: r.watermark for r in got.collect()}
    best = None
    for arr, pos, ev, ok in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[pos] == (None if best is None else best - 2), pos
        if ok and ev is not None:
            best = ev if best is None else max(best, ev)


def test_arrival_watermark_splits_a_burst_of_arrivals(spark):
    from shoplens.operators.lateness import arrival_ranges

    rnd = random.Random(9)
    # a sparse stretch of arrivals, then a dense burst holding most rows
    arrivals = [i * 1000 for i in range(100)] + [100_000 + i for i in range(900)]
    rows = [(a, i, rnd.randrange(0, 5000)) for i, a in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "arr bigint, pos bigint, ev bigint")
    sizes = arrival_ranges(df, "arr", 50, "r").groupBy("r").count().collect()
    assert len(sizes) >= 15 and max(r["count"] for r in sizes) <= 100
    got = {r.pos: r.watermark for r in arrival_watermark(df, ["arr", "pos"], "ev", width=50).collect()}
    best = None
    for arr, pos, ev in sorted(rows):
        assert got[pos] == best, pos
        best = ev if best is None else max(best, ev)


def brute_runs(rows, steps, within, inclusive):
    by_key = defaultdict(list)
    for k, t, seq, state in rows:
        by_key[k].append((t, seq, state))
    out = set()
    n = len(steps)
    for k, evs in by_key.items():
        evs.sort()
        for i in range(n - 1, len(evs)):
            window = evs[i - n + 1:i + 1]
            if all(cond(e[2]) for cond, e in zip(steps, window)):
                span = window[-1][0] - window[0][0]
                if (span <= within) if inclusive else (span < within):
                    out.add((k, window[0][1], window[-1][1], window[0][0], window[-1][0]))
    return out


@pytest.mark.parametrize("n_steps,within,inclusive", [(2, 2, True), (3, 5, False), (3, 3, False)])
def test_strict_runs_across_blocks(spark, n_steps, within, inclusive):
    rows = events(n_steps * 10 + within, n=400, span=80)
    df = spark.createDataFrame(rows, "k int, t bigint, seq bigint, state string")
    steps = [F.col("state") == "fail"] * n_steps
    got = strict_runs(df, ["k"], "t", "seq", steps, within, inclusive=inclusive, block=max(within, 4)).collect()
    got = {(r.k, r.first_seq, r.last_seq, r.first_t, r.last_t) for r in got}
    want = brute_runs(rows, [lambda s: s == "fail"] * n_steps, within, inclusive)
    assert got == want


def brute_bursts(rows, within, min_hits):
    by_key = defaultdict(list)
    for k, t, seq, state in rows:
        by_key[k].append((t, seq, state == "fail"))
    out = set()
    for k, evs in by_key.items():
        evs.sort()
        burst = None
        for t, seq, hit in evs:
            if burst is not None and t <= burst[0] + within:
                if hit:
                    burst = (burst[0], burst[1], t, seq, burst[4] + 1)
                else:
                    burst = None
                continue
            if burst is not None and burst[4] >= min_hits:
                out.add((k,) + burst)
            burst = (t, seq, t, seq, 1) if hit else None
        if burst is not None and burst[4] >= min_hits:
            out.add((k,) + burst)
    return out


@pytest.mark.parametrize("seed,block", [(1, 3), (2, 4), (3, 7), (4, 60)])
def test_anchored_bursts_across_blocks(spark, seed, block):
    rows = events(seed, n=400, keys=3, span=60, states=("fail", "fail", "fail", "success"))
    df = spark.createDataFrame(rows, "k int, t bigint, seq bigint, state string")
    got = anchored_bursts(df, ["k"], "t", "seq", F.col("state") == "fail", within=2, min_hits=2, block=block).collect()
    got = {(r.k, r.first_t, r.first_seq, r.last_t, r.last_seq, r.hits) for r in got}
    assert got == brute_bursts(rows, 2, 2)


def test_anchored_bursts_over_one_unbroken_run(spark):
    """An account under attack for hours, with two levels of joined chunks."""
    rnd = random.Random(6)
    rows, t = [], 0
    for seq in range(12_000):
        rows.append((1, t, seq, "fail" if rnd.random() < 0.999 else "success"))
        t += rnd.randint(0, 2)
    df = spark.createDataFrame(rows, "k int, t bigint, seq bigint, state string")
    got = anchored_bursts(df, ["k"], "t", "seq", F.col("state") == "fail", within=2, min_hits=2, block=5).collect()
    assert {(r.k, r.first_t, r.first_seq, r.last_t, r.last_seq, r.hits) for r in got} == brute_bursts(rows, 2, 2)


@pytest.mark.parametrize("fan,levels", [(2, 1), (2, 3), (3, 2), (256, 2)])
def test_entry_states(spark, fan, levels):
    rnd = random.Random(fan)
    rest, maps = 3, {}
    for k in range(3):
        for c in range(60):
            if rnd.random() < 0.9:
                maps[k, c] = [rnd.choice([0, 1, 2, 3]) for _ in range(rest + 1)]
    want = set()
    for k in range(3):
        state = rest
        for c in range(61):
            if state != rest:
                want.add((k, c, state))
            state = maps[k, c][state] if (k, c) in maps else rest
    df = spark.createDataFrame([(k, c, m) for (k, c), m in maps.items()], "k int, _c long, _map array<int>")
    got = [tuple(r) for r in entry_states(df, ["k"], rest, fan, levels).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_carry_forward_across_blocks(spark):
    rows = [(k, t, s, v) for (k, t, s, v) in
            ((r[0], r[1], r[2], r[2] if r[3] == "success" else None) for r in events(9, n=300, span=100))]
    df = spark.createDataFrame(rows, "k int, t bigint, seq bigint, v bigint")
    got = carry_forward(df, ["k"], "t", "seq", F.col("v"), "last_v", block=5).collect()
    got = {r.seq: r.last_v for r in got}
    last = {}
    for k, t, s, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if v is not None:
            last[k] = v
        assert got[s] == last.get(k), s


def test_next_target_across_blocks(spark):
    rnd = random.Random(11)
    rows = [(rnd.randrange(5), rnd.randrange(0, 200), i, rnd.choice(["create", "pay", "other"])) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t bigint, seq bigint, e string")
    within = 15
    got = next_target(df, ["k"], "t", "seq", F.col("e") == "create", F.col("e") == "pay", within, block=20).collect()
    got = {r.seq: (r.next_t, r.next_seq) for r in got}
    by_key = defaultdict(list)
    for k, t, s, e in rows:
        by_key[k].append((t, s, e))
    for evs in by_key.values():
        evs.sort()
        for i, (t, s, e) in enumerate(evs):
            if e != "create":
                continue
            nxt = next(((t2, s2) for t2, s2, e2 in evs[i + 1:] if e2 == "pay"), None)
            if nxt is not None and nxt[0] - t < within:
                assert got[s] == nxt
            else:
                assert got[s] == (None, None) or got[s][0] - t >= within


def test_numbered_across_buckets(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["x", "y"]), rnd.randrange(0, 100), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t bigint, seq bigint")
    got = {r.seq: r.n for r in numbered(df, "k", ["t", "seq"], "t", "n", bucket=7).collect()}
    for key in ("x", "y"):
        mine = sorted((t, s) for k, t, s in rows if k == key)
        for i, (t, s) in enumerate(mine, start=1):
            assert got[s] == i


def test_band_join_small_buckets(spark):
    rnd = random.Random(8)
    left = [(rnd.choice("ab"), rnd.randrange(0, 100), i) for i in range(150)]
    right = [(rnd.choice("abc"), rnd.randrange(0, 100), 1000 + i) for i in range(150)]
    ldf = spark.createDataFrame(left, "k string, lt bigint, ls bigint")
    rdf = spark.createDataFrame(right, "k string, rt bigint, rs bigint")
    got = {(r.ls, r.rs) for r in band_join(ldf, rdf, "k", "lt", "rt", -3, 5, bucket=4).collect()}
    want = {(ls, rs) for k1, lt, ls in left for k2, rt, rs in right if k1 == k2 and -3 <= rt - lt <= 5}
    assert got == want
    assert band_join(ldf, rdf, "k", "lt", "rt", -3, 5, bucket=4).count() == len(want)


def test_pair_in_order_accounts_for_every_row(spark):
    rnd = random.Random(2)
    left = [(rnd.choice("abcd"), rnd.randrange(0, 30), i) for i in range(80)]
    right = [(rnd.choice("abce"), rnd.randrange(0, 30), 500 + i) for i in range(70)]
    ldf = spark.createDataFrame(left, "k string, lt bigint, ls bigint")
    rdf = spark.createDataFrame(right, "k string, rt bigint, rs bigint")
    cond = (F.col("_r.rt") - F.col("_l.lt")).between(-5, 3)
    out = pair_in_order(ldf, rdf, "k", ["lt", "ls"], ["rt", "rs"], "lt", "rt", cond, ["ls", "lt"], ["rs", "rt"]).collect()
    lefts = [r.ls for r in out if r.ls is not None]
    rights = [r.rs for r in out if r.rs is not None]
    assert sorted(lefts) == sorted(x[2] for x in left)
    assert sorted(rights) == sorted(x[2] for x in right)
    want_matched = set()
    for key in "abcde":
        ls_ = sorted((t, s) for k, t, s in left if k == key)
        rs_ = sorted((t, s) for k, t, s in right if k == key)
        for (lt, lsq), (rt, rsq) in zip(ls_, rs_):
            if -5 <= rt - lt <= 3:
                want_matched.add((lsq, rsq))
    assert {(r.ls, r.rs) for r in out if r.outcome == "matched"} == want_matched
