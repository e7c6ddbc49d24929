"""Counting rows in tumbling and hopping (sliding) event-time windows.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide`` since
the epoch, named by their end; empty windows give no row.  All arithmetic is
on integer epoch units (seconds or milliseconds), in "pane" units of one
slide: a row at time t lies in the windows whose end pane is in
``(floor(t / slide), floor(t / slide) + size / slide]``.

Two plans are offered:

* ``explode``: copy each row once per window and count by (keys, end).  One
  shuffle with map-side partial counts; kept for tumbling windows and checks.
* ``sweep``: each row adds +1 where its run of window ends starts and -1 after
  it ends; a running sum over those change points, per key and per block of
  window ends, gives every count, and each constant stretch is expanded into
  its window ends.  The work per row is constant however many windows overlap
  (720 for a one-hour window sliding every five seconds), and the blocks keep
  each sort bounded by time span, not by data size, so a hot key is spread
  over many tasks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n

# Measured: the sweep plan beat copying rows already at 12 windows per row.
EXPLODE_MAX_WINDOWS = 1
#: Rows, each taken once per window that holds it, that one task sorts in well under 1 GB.
ROWS_PER_TASK = 4_000_000


def pane_of(t: Column, slide: int) -> Column:
    return F.floor(t / F.lit(slide)).cast("long")


def tasks_for(rows: DataFrame, per_row: int = 1) -> int:
    """Tasks for work that makes ``per_row`` rows of each of ``rows``, so that a task's share doesn't grow with them.

    Counting a stored table reads no more than its files' footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, ceil(rows.count() * per_row / ROWS_PER_TASK))


def tumbling_end(t: Column, size: int) -> Column:
    """End of the tumbling window ``[end - size, end)`` holding t (same unit)."""
    return (F.floor(t / F.lit(size)) + 1).cast("long") * F.lit(size)


def cover_runs(df: DataFrame, keys: list[str], first_col: str, last_col: str, block: int,
               weight: Column | None = None, out_count: str = "count", tasks: int | None = None) -> DataFrame:
    """For every integer point, how many rows' ``[first, last]`` ranges cover it, as runs of points with equal counts.

    Returns (keys..., first, last, count) for counts above zero.  Ranges
    are cut at multiples of ``block``; each piece becomes two change points,
    the change points are summed per (keys, block, point) with map-side partial
    aggregation, and a running sum within each (keys, block) gives the count.
    With ``tasks``, the pieces are dealt to so many tasks by (keys, block), which then do all the rest.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    first, last = F.col(first_col), F.col(last_col)
    pieces = (
        df.where(first <= last)
        .select(*keys, first.alias("_f"), last.alias("_l"), w.alias("_w"))
        .withColumn("_b", F.explode(F.sequence(F.floor(F.col("_f") / block), F.floor(F.col("_l") / block))))
        .withColumn("_s", F.greatest(F.col("_f"), F.col("_b") * block))
        .withColumn("_e", F.least(F.col("_l"), (F.col("_b") + 1) * block - 1))
    )
    if tasks:
        pieces = pieces.select(*keys, "_b", "_s", "_e", "_w").repartition(tasks, *keys, "_b")
    changes = pieces.select(
        *keys, "_b",
        F.explode(F.array(
            F.struct(F.col("_s").alias("p"), F.col("_w").alias("d")),
            F.struct((F.col("_e") + 1).alias("p"), (-F.col("_w")).alias("d")),
        )).alias("_c"),
    ).select(*keys, "_b", F.col("_c.p").alias("_p"), F.col("_c.d").alias("_d"))
    summed = changes.groupBy(*keys, "_b", "_p").agg(F.sum("_d").alias("_d"))
    w_run = Window.partitionBy(*keys, "_b").orderBy("_p")
    running = summed.select(
        *keys, "_b", "_p",
        F.sum("_d").over(w_run.rowsBetween(Window.unboundedPreceding, 0)).alias("_n"),
        F.lead("_p").over(w_run).alias("_next"),
    )
    run_end = F.coalesce(F.col("_next"), (F.col("_b") + 1) * block) - 1
    return running.where(F.col("_n") > 0).select(*keys, F.col("_p").alias("first"), run_end.alias("last"), F.col("_n").alias(out_count))


def cover_counts(df: DataFrame, keys: list[str], first_col: str, last_col: str,
                 block: int, weight: Column | None = None, out_point: str = "point",
                 out_count: str = "count", tasks: int | None = None) -> DataFrame:
    """The runs of ``cover_runs`` point by point: (keys..., point, count)."""
    runs = cover_runs(df, keys, first_col, last_col, block, weight, out_count, tasks)
    return runs.select(*keys, F.explode(F.sequence("first", "last")).alias(out_point), out_count)


def top_of_runs(runs: DataFrame, order: list[Column], n: int, longest: int, out_point: str = "point") -> DataFrame:
    """The rows that can be among the first ``n`` by ``order`` at some point, point by point; rank them to get those that are.

    ``runs`` hold from ``first`` to ``last``, at most ``longest`` points.  Each is cut into
    the largest cells that fit: 2^k points long, starting at a multiple of that.  All
    runs of a cell cover all of it, so only its first ``n`` matter, and what is left
    to rank depends on the number of points, not on that of runs.
    """
    rest = [c for c in runs.columns if c not in ("first", "last")]
    sizes = runs.withColumn("_k", F.explode(F.array(*map(F.lit, range(longest.bit_length())))))
    # The cells of 2^k points between both ends, of which larger cells take all but an odd one at each end.
    between = sizes.select(*rest, "_k", F.expr("shiftright(first + shiftleft(1L, _k) - 1, _k)").alias("_from"), F.expr("shiftright(last + 1, _k)").alias("_to"))
    ends = between.where("_from < _to").select(*rest, "_k", F.explode(F.expr("array(if(_from & 1 = 1, _from, null), if(_to & 1 = 1, _to - 1, null))")).alias("_at"))
    # A cell is named by twice its middle, which no other cell shares and whose lowest bit is its length.
    cut = ends.where("_at is not null").select(*rest, F.expr("shiftleft(2 * _at + 1, _k)").alias("_cell"))
    best = top_n(cut, ["_cell"], order, n, "_place")
    points = F.expr("sequence((_cell - (_cell & -_cell)) div 2, (_cell + (_cell & -_cell)) div 2 - 1)")
    return best.select(*rest, F.explode(points).alias(out_point))


def hopping_counts(df: DataFrame, keys: list[str], t_col: str, size: int, slide: int,
                   first_end_pane: Column | None = None, method: str = "auto",
                   out_count: str = "count", tasks: int | None = None) -> DataFrame:
    """Rows per (keys, window end) for windows of ``size`` sliding by ``slide``.

    ``t_col`` is an integer epoch time in the same unit as ``size`` and
    ``slide``.  ``first_end_pane`` optionally drops a row's windows ending
    before that pane (a per-row lateness cut).  ``tasks`` (see ``tasks_for``) is
    for keys that are as many as the rows, of which few can be counted before a shuffle.  Returns (keys..., ``end``,
    ``out_count``) with ``end`` in the time unit.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per_row = size // slide
    pane = pane_of(F.col(t_col), slide)
    first = pane + 1
    if first_end_pane is not None:
        first = F.greatest(first, first_end_pane)
    last = pane + per_row
    if method == "auto":
        method = "explode" if per_row <= EXPLODE_MAX_WINDOWS else "sweep"
    staged = df.select(*keys, first.alias("_first"), last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    if tasks:
        staged = staged.repartition(tasks, *keys, "_first")
    # Rows sharing keys and window range collapse to one weighted row before
    # any copying, so a busy key costs one row per pane, not one per event.
    panes = staged.groupBy(*keys, "_first", "_last").agg(F.count(F.lit(1)).alias("_w"))
    if method == "explode":
        ends = panes.select(*keys, F.explode(F.sequence("_first", "_last")).alias("_pe"), "_w")
        counted = ends.groupBy(*keys, "_pe").agg(F.sum("_w").cast("long").alias(out_count))
    elif method == "sweep":
        block = max(per_row, 256)
        counted = cover_counts(panes, keys, "_first", "_last", block, weight=F.col("_w"),
                               out_point="_pe", out_count=out_count, tasks=tasks)
    else:
        raise ValueError(f"unknown method {method!r}")
    return counted.select(*keys, (F.col("_pe") * slide).alias("end"), F.col(out_count))
