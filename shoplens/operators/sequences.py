"""Ordered event patterns per key: adjacent pairs, strict runs and anchored bursts.

Patterns look at a key's events in (time, seq) order.  A window partitioned by
the key alone would put a busy key (an account under attack, a crawler's
address) into one task, so events are cut into time blocks per key instead.
Each block also receives, as read-only context, the events of the previous
block that lie within the pattern's time limit before the block starts (and,
for look-ahead, the next block's events within the limit after it ends).

Because a match can only involve events closer together than the time limit,
the view of a block is a contiguous slice of the key's full sequence that
holds every event a match ending (or starting) in the block can touch; lags
and leads computed inside it are therefore exact for every row that can
match, and rows never match twice because only a block's own rows report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SECONDS = 3600
# Chunks, and groups of them, that are joined in one row.
FAN_IN = 256


def with_context(df: DataFrame, t_col: str, block: int, lookback: int = 0,
                 lookahead: int = 0) -> DataFrame:
    """Add ``_blk`` and ``_ctx``: each row in its own block, plus context copies.

    A row is copied into the next block when it lies within ``lookback`` of
    that block's start, and into the previous block when within ``lookahead``
    of that block's end.  Requires both limits to be at most ``block``.
    """
    if lookback > block or lookahead > block:
        raise ValueError("time limits must not exceed the block length")
    t = F.col(t_col)
    b = F.floor(t / block).cast("long")
    own = F.struct(b.alias("blk"), F.lit(False).alias("ctx"))
    nxt = F.when(t >= (b + 1) * block - lookback, F.struct((b + 1).alias("blk"), F.lit(True).alias("ctx")))
    prv = F.when(t < b * block + lookahead, F.struct((b - 1).alias("blk"), F.lit(True).alias("ctx")))
    copies = F.filter(F.array(own, nxt, prv), lambda c: c.isNotNull())
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn("_blk", F.col("_copy.blk"))
            .withColumn("_ctx", F.col("_copy.ctx"))
            .drop("_copy"))


def strict_runs(df: DataFrame, keys: list[str], t_col: str, seq_col: str,
                steps: list[Column], within: int, inclusive: bool = False,
                carry: list[str] | None = None,
                block: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Matches of strictly adjacent steps, one condition per step, per key.

    Step k + 1 must be the event directly after step k among all the key's
    events (no filtering first).  The last step's time minus the first's must
    be below ``within`` (at most, with ``inclusive``).  Matches may overlap.
    Returns one row per match: keys, ``first_seq``, ``last_seq``,
    ``first_t``, ``last_t`` and, for each name in ``carry``, an array of that
    column over the matched events in order.
    """
    carry = carry or []
    n = len(steps)
    staged = df.select(*keys, t_col, seq_col, *carry,
                       *[s.alias(f"_step{i}") for i, s in enumerate(steps)])
    staged = with_context(staged, t_col, block, lookback=within)
    w = Window.partitionBy(*keys, "_blk").orderBy(t_col, seq_col)
    back = n - 1
    cond = F.lit(True)
    for i in range(n):
        # step i is the event (n - 1 - i) places before the current one
        lag = back - i
        step = F.col(f"_step{i}") if lag == 0 else F.lag(f"_step{i}", lag).over(w)
        cond = cond & F.coalesce(step, F.lit(False))
    first_t = F.col(t_col) if back == 0 else F.lag(t_col, back).over(w)
    first_seq = F.col(seq_col) if back == 0 else F.lag(seq_col, back).over(w)
    span = F.col(t_col) - first_t
    in_time = span <= within if inclusive else span < within
    carried = [
        F.array(*[(F.col(c) if back - i == 0 else F.lag(c, back - i).over(w)) for i in range(n)]).alias(c)
        for c in carry
    ]
    found = staged.select(
        *keys, "_ctx",
        first_seq.alias("first_seq"), F.col(seq_col).alias("last_seq"),
        first_t.alias("first_t"), F.col(t_col).alias("last_t"),
        (cond & in_time).alias("_hit"),
        *carried,
    )
    return found.where(F.col("_hit") & ~F.col("_ctx")).drop("_hit", "_ctx")


def carry_forward(df: DataFrame, keys: list[str], t_col: str, seq_col: str,
                  value: Column, out_col: str, block: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Per key in (t, seq) order, the latest non-NULL ``value`` at or before each row.

    Done per time block, with each block's last value carried to later blocks
    through a small per-key summary, so no task holds a whole busy key.
    """
    b = F.floor(F.col(t_col) / block).cast("long")
    staged = df.withColumn("_blk", b).withColumn("_val", value)
    w = Window.partitionBy(*keys, "_blk").orderBy(t_col, seq_col).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_in", F.last("_val", ignorenulls=True).over(w))
    last_of_block = (staged.where(F.col("_val").isNotNull())
                     .groupBy(*keys, "_blk")
                     .agg(F.max_by("_val", F.struct(t_col, seq_col)).alias("_bval")))
    blocks = staged.select(*keys, "_blk").distinct()
    # Blocks without a value of their own still need the latest earlier one.
    all_blocks = blocks.join(last_of_block.select(*keys, "_blk", "_bval"), [*keys, "_blk"], "left")
    w_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = all_blocks.select(*keys, "_blk", F.last("_bval", ignorenulls=True).over(w_blocks).alias("_prev"))
    out = staged.join(carried, [*keys, "_blk"], "left")
    return out.withColumn(out_col, F.coalesce(F.col("_in"), F.col("_prev"))).drop("_blk", "_val", "_in", "_prev")


def anchored_bursts(df: DataFrame, keys: list[str], t_col: str, seq_col: str,
                    is_hit: Column, within: int, min_hits: int = 2,
                    block: int = 60) -> DataFrame:
    """Bursts of hits that start at a hit and close at a fixed deadline.

    Per key in (t, seq) order with no burst open, a hit opens a burst with
    deadline first time + ``within``.  While open, a row at or before the
    deadline joins if a hit and cancels the burst (no alert) otherwise.  The
    first row after the deadline, or the end of the key's rows, closes it,
    alerting if it holds at least ``min_hits`` hits; that row is then handled
    with no burst open.  Times are integer seconds.

    Each anchor depends on the one before, so the scan is sequential; it is
    split into time chunks of ``block`` seconds anyway.  A chunk can be entered
    in only ``within + 1`` states (no burst open, or a burst open whose
    deadline falls in the chunk's first ``within`` seconds), so every chunk is
    folded once per possible entry state, in parallel.  What the chunks do to the
    state is then joined in a tree (``entry_states``), which gives each chunk's real
    entry state; alerts come from that variant, and bursts that cross a chunk's end
    are completed from the next chunk's.
    """
    w = within
    size = max(block, w + 1)
    hit = F.coalesce(is_hit, F.lit(False))
    ev = df.select(*keys, F.col(t_col).cast("long").alias("_t"), F.col(seq_col).alias("_s"), hit.alias("_h"))
    ev = ev.withColumn("_c", F.floor(F.col("_t") / size).cast("long"))
    chunks = ev.groupBy(*keys, "_c").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_t").alias("t"), F.col("_s").alias("s"),
                                             F.col("_h").alias("h")))).alias("_ev"))
    start = F.col("_c") * size
    alert_type = "array<struct<ft:bigint,fs:bigint,lt:bigint,ls:bigint,n:int>>"

    def initial(j):
        entry_open = j < w
        return F.struct(
            F.lit(entry_open).alias("open"), F.lit(False).alias("own"),
            (start + j if entry_open else F.lit(None).cast("long")).alias("dl"),
            F.lit(None).cast("long").alias("ft"), F.lit(None).cast("long").alias("fs"),
            F.lit(None).cast("long").alias("lt"), F.lit(None).cast("long").alias("ls"),
            F.lit(0).alias("n"),
            F.lit(0).alias("cn"), F.lit(None).cast("long").alias("clt"), F.lit(None).cast("long").alias("cls"),
            F.lit(0).alias("cend"),
            F.array().cast(alert_type).alias("out"),
        )

    def rebuild(acc, **changes):
        fields = ["open", "own", "dl", "ft", "fs", "lt", "ls", "n", "cn", "clt", "cls", "cend", "out"]
        return F.struct(*[(changes[f] if f in changes else acc[f]).alias(f) for f in fields])

    def closed_out(acc):
        burst = F.struct(acc["ft"].alias("ft"), acc["fs"].alias("fs"), acc["lt"].alias("lt"),
                         acc["ls"].alias("ls"), acc["n"].alias("n"))
        keep = acc["open"] & acc["own"] & (acc["n"] >= min_hits)
        return F.when(keep, F.array_append(acc["out"], burst)).otherwise(acc["out"])

    def step(acc, e):
        inside = acc["open"] & (e["t"] <= acc["dl"])
        join_own = inside & e["h"] & acc["own"]
        join_entry = inside & e["h"] & ~acc["own"]
        cancel = inside & ~e["h"]
        # the entry burst ends here: normally (a row after its deadline) or cancelled
        entry_end = F.when(cancel & ~acc["own"], 2).when(~inside & acc["open"] & ~acc["own"], 1) \
                     .otherwise(acc["cend"])
        after = rebuild(
            acc,
            open=e["h"], own=e["h"], dl=F.when(e["h"], e["t"] + w),
            ft=F.when(e["h"], e["t"]), fs=F.when(e["h"], e["s"]), lt=F.when(e["h"], e["t"]),
            ls=F.when(e["h"], e["s"]), n=F.when(e["h"], F.lit(1)).otherwise(F.lit(0)),
            cend=entry_end, out=closed_out(acc),
        )
        return (F.when(join_own, rebuild(acc, lt=e["t"], ls=e["s"], n=acc["n"] + 1))
                .when(join_entry, rebuild(acc, cn=acc["cn"] + 1, clt=e["t"], cls=e["s"]))
                .when(cancel, rebuild(acc, open=F.lit(False), own=F.lit(False), cend=entry_end))
                .otherwise(after))

    def finish(acc):
        crosses = acc["open"] & acc["own"] & (acc["dl"] >= start + size)
        # an entry burst still open at the chunk's end closes before any later row
        cend = F.when(acc["open"] & ~acc["own"], 1).otherwise(acc["cend"])
        return F.struct(
            F.when(crosses, acc["out"]).otherwise(closed_out(acc)).alias("out"),
            F.when(crosses, F.struct(acc["ft"].alias("ft"), acc["fs"].alias("fs"), acc["lt"].alias("lt"),
                                     acc["ls"].alias("ls"), acc["n"].alias("n"), acc["dl"].alias("dl")))
            .alias("carry"),
            acc["cn"].alias("cn"), acc["clt"].alias("clt"), acc["cls"].alias("cls"), cend.alias("cend"),
        )

    variants = chunks.select(
        *keys, "_c",
        F.array(*[F.aggregate("_ev", initial(j), step, finish) for j in range(w + 1)]).alias("_v"),
    )

    # What a chunk does to the next one's entry state, for each state it may be entered in.
    leaves = F.exists("_v", lambda v: v["carry"].isNotNull())
    exits = F.transform("_v", lambda v: F.coalesce(v["carry"]["dl"] - start - size, F.lit(w)).cast("int"))
    entries = entry_states(variants.where(leaves).select(*keys, "_c", exits.alias("_map")), keys, w)
    real = variants.join(entries, [*keys, "_c"], "left").select(*keys, "_c", F.element_at("_v", F.coalesce("_entry", F.lit(w)) + 1).alias("_r"))
    inside = real.select(*keys, F.inline("_r.out"))

    # A burst that is open at a chunk's end reaches into the next chunk at most.
    in_order = Window.partitionBy(*keys).orderBy("_c")
    follows = F.lead("_c").over(in_order) == F.col("_c") + 1
    after = F.when(follows, F.lead(F.struct("_r.cn", "_r.clt", "_r.cls", "_r.cend")).over(in_order))
    crossing = real.select(*keys, "_r.carry", after.alias("_a")).where("carry is not null and not coalesce(_a.cend = 2, false)")
    more = F.coalesce(F.col("_a.cn"), F.lit(0))
    spanning = crossing.select(
        *keys, "carry.ft", "carry.fs", F.when(more > 0, F.col("_a.clt")).otherwise(F.col("carry.lt")).alias("lt"),
        F.when(more > 0, F.col("_a.cls")).otherwise(F.col("carry.ls")).alias("ls"), (F.col("carry.n") + more).alias("n"),
    ).where(F.col("n") >= min_hits)
    bursts = inside.unionByName(spanning)
    return bursts.select(
        *keys,
        F.col("fs").alias("first_seq"), F.col("ls").alias("last_seq"),
        F.col("ft").alias("first_t"), F.col("lt").alias("last_t"),
        F.col("n").alias("hits"),
    )


def entry_states(maps: DataFrame, keys: list[str], rest: int, fan: int = FAN_IN, levels: int = 2) -> DataFrame:
    """The state in which each chunk is entered, from what every chunk before it does to a state.

    ``maps`` has ``keys, _c`` (the chunk's number) and ``_map``, an array with the exit
    state for each entry state from 0 to ``rest``.  A chunk without a row always
    leaves ``rest``.  Returns ``keys, _c, _entry`` for chunks entered in another state.

    Maps are joined like a tree: those of ``fan`` chunks in a row become one, and
    ``fan`` of these again, so no row holds a whole stretch however long it is; then
    the states are handed down the same way.
    """
    def step(state: Column, member: Column) -> Column:
        """Take the next member; where some are missing before it, it is entered in ``rest``."""
        entered = F.when(member["c"] == state["next"], state["at"]).otherwise(F.lit(rest))
        return F.struct((member["c"] + 1).alias("next"), F.element_at(member["map"], entered + 1).alias("at"))

    def joined(rows: DataFrame) -> DataFrame:
        group = F.floor(F.col("_c") / fan).cast("long")
        members = F.array_sort(F.collect_list(F.struct(F.col("_c").alias("c"), F.col("_map").alias("map"))))
        groups = rows.groupBy(*keys, group.alias("_c")).agg(members.alias("_members"))

        def whole(entry: int) -> Column:
            begin = F.struct((F.col("_c") * fan).alias("next"), F.lit(entry).alias("at"))
            return F.aggregate("_members", begin, step, lambda s: F.when(s["next"] == (F.col("_c") + 1) * fan, s["at"]).otherwise(F.lit(rest)))

        return groups.withColumn("_map", F.array(*map(whole, range(rest + 1))))

    def handed_down(groups: DataFrame, first: Column) -> DataFrame:
        """States after each member, for the chunk or group behind it."""
        begin = F.struct(first.alias("next"), F.coalesce("_entry", F.lit(rest)).alias("at"), F.array().cast("array<struct<_c:bigint,_entry:int>>").alias("out"))

        def record(state: Column, member: Column) -> Column:
            after = step(state, member)
            known = F.struct(after["next"].alias("_c"), after["at"].alias("_entry"))
            return F.struct(after["next"].alias("next"), after["at"].alias("at"), F.when(after["at"] < rest, F.array_append(state["out"], known)).otherwise(state["out"]).alias("out"))

        return groups.select(*keys, F.inline(F.aggregate("_members", begin, record, lambda s: s["out"])))

    tree = [joined(maps)]
    for _ in range(levels - 1):
        tree.append(joined(tree[-1]))
    members = F.array_sort(F.collect_list(F.struct(F.col("_c").alias("c"), F.col("_map").alias("map"))))
    top = tree[-1].groupBy(*keys).agg(members.alias("_members")).withColumn("_entry", F.lit(rest))
    states = handed_down(top, F.lit(None).cast("long"))
    for groups in reversed(tree):
        states = handed_down(groups.join(states, [*keys, "_c"], "left"), F.col("_c") * fan).unionByName(
            states.select(*keys, (F.col("_c") * fan).alias("_c"), "_entry")).distinct()
    return states
