"""Live windows under record watermarks: each row meets the watermark of all rows that arrived before it.

Spark's own watermark moves once per micro-batch, so which late rows count
depends on where batches begin.  Here the largest event time seen is carried from
one micro-batch to the next and every row gets the watermark it met, so results
depend on arrival order alone and equal those of a batch run over the whole log.

All outputs of a micro-batch become visible together: the row in ``progress`` is
written last, and readers take only batches up to the last one that has it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.time import hour_end_seconds
from shoplens.operators.lateness import arrival_watermark
from shoplens.operators.ranking import top_n
from shoplens.operators.windows import cover_runs, pane_of, tasks_for, top_of_runs
from shoplens.streaming.sinks import BATCH_COL, read_batches, write_batch

PROGRESS = "progress"
# Microseconds from one window's end to the next, in tables with a row per run of windows.
SLIDE_COL = "slide_us"


class Outputs:
    """Tables that a live job appends to in every micro-batch, committed together.

    A replayed batch overwrites its own folders.  ``state`` is what the next batch
    needs; it is read from the last batch's folder alone, so reads don't grow with
    the job's age.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{self.path}/{name}", batch_id)

    def written(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` and return them as read back, so that later steps don't make or cache them again."""
        self.write(name, rows, batch_id)
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{self.path}/{name}/{BATCH_COL}={batch_id}")

    def commit(self, spark: SparkSession, batch_id: int, latest: int | None) -> None:
        """Make a batch's outputs visible, and keep the largest event time seen so far."""
        rows = spark.range(1).select(F.lit(latest).cast("long").alias("latest"))
        self.write(PROGRESS, rows.coalesce(1), batch_id)

    def latest(self, spark: SparkSession, before_batch: int) -> int | None:
        """The largest event time of all batches before this one."""
        if before_batch == 0:
            return None
        return spark.read.schema("latest long").parquet(f"{self.path}/{PROGRESS}/{BATCH_COL}={before_batch - 1}").first()[0]

    def state(self, spark: SparkSession, name: str, schema: str, before_batch: int) -> DataFrame:
        """What the batch before this one left in table ``name``."""
        if before_batch == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/{name}/{BATCH_COL}={before_batch - 1}")

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """All committed rows of table ``name``, with their ``batch_id``; None before the first commit."""
        done = read_batches(spark, f"{self.path}/{PROGRESS}")
        if done is None:
            return None
        last: Row = done.agg(F.max(BATCH_COL)).first()
        rows = read_batches(spark, f"{self.path}/{name}").where(F.col(BATCH_COL) <= last[0])
        return each_window(rows) if SLIDE_COL in rows.columns else rows


def each_window(runs: DataFrame) -> DataFrame:
    """Rows by ``window_end``, from rows that hold for all windows from number ``first`` to ``last`` (see ``Sliding.runs``)."""
    rest = [c for c in runs.columns if c not in ("first", "last", SLIDE_COL)]
    each = runs.select(F.explode(F.sequence("first", "last")).alias("_window"), SLIDE_COL, *rest)
    return each.select(F.timestamp_micros(F.col("_window") * F.col(SLIDE_COL)).alias("window_end"), *rest)


def with_watermark(batch: DataFrame, order: list[str] | None, event_col: str, latest: int | None, delay: int, counts: Column) -> DataFrame:
    """Add the ``watermark`` each row meets: the largest event time of all earlier rows, of this and of earlier batches, minus ``delay``.

    Where rows have no ``order`` of arrival, only those of earlier batches are earlier.
    """
    carried = F.lit(None if latest is None else latest - delay).cast("long")
    if order is None:
        return batch.withColumn("watermark", carried)
    return arrival_watermark(batch, order, event_col, delay=delay, counts=counts).withColumn("watermark", F.greatest("watermark", carried))


def ranking_changes(before: DataFrame, after: DataFrame, group: str) -> DataFrame:
    """All rows of groups whose ranking changed: ``op`` is '-' for rows that go, '+' for new ones, '=' for those that stay."""
    columns = after.columns
    sides = before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    rows = sides.groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    op = F.when(F.col("_old") == F.col("_new"), "=").when(F.col("_new") == 1, "+").otherwise("-")
    changed = F.max(F.col("_old") != F.col("_new")).over(Window.partitionBy(group))
    return rows.withColumns({"op": op, "_changed": changed}).where("_changed").select("op", *columns)


def current_rows(changes: DataFrame, op_col: str = "op") -> DataFrame:
    """The table that a changelog leaves: each '+' row adds a row, each '-' row removes an equal one.

    Signs are summed per row before the shuffle, so neither the order of changes
    nor a row that comes and goes very often matters.
    """
    columns = [c for c in changes.columns if c != op_col]
    sign = F.when(F.col(op_col) == "+", 1).when(F.col(op_col) == "-", -1).otherwise(0)
    left = changes.groupBy(*columns).agg(F.sum(sign).cast("int").alias("_times")).where("_times > 0")
    return left.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).drop("_times", "_copy")


@dataclass(frozen=True)
class Sliding:
    """What a job counts: rows by ``keys`` in windows of ``size`` that slide by ``slide``, and the top ``n`` of each.

    Times are whole numbers, ``per_second`` of them a second.  A window stays open
    until the watermark, the largest time of earlier rows minus ``delay``, reaches
    its end.
    """

    keys: tuple[str, ...]
    size: int
    slide: int
    n: int | None = None
    delay: int = 0
    per_second: int = 1
    count: str = "view_count"

    def first_open(self, latest: int | None) -> int:
        """Number of the first window that is open once ``latest`` has been seen; windows are numbered by their ends."""
        return -(1 << 62) if latest is None else (latest - self.delay) // self.slide + 1

    @property
    def slide_us(self) -> int:
        return self.slide * 1_000_000 // self.per_second

    @property
    def longest(self) -> int:
        """Windows that a run may have."""
        return max(self.size // self.slide, 256)

    def window_end(self, pane: Column) -> Column:
        return F.timestamp_micros(pane.cast("long") * self.slide_us)

    def runs(self, ranges: DataFrame, first_open: int) -> DataFrame:
        """Rows per key in the open windows, from rows that count in the windows from ``first_end`` to ``last_end``.

        Neighbouring windows with equal counts share a row, from number ``first`` to ``last``:
        a key's count changes where rows enter or leave, not with every slide.
        """
        # A run is cut into at most two cells of each size to be ranked.
        tasks = tasks_for(ranges, 2 * self.longest.bit_length()) if self.n else None
        counted = cover_runs(ranges, list(self.keys), "first_end", "last_end", self.longest, weight=F.col("n"), out_count=self.count, tasks=tasks)
        still = counted.where(F.col("last") >= first_open).withColumn("first", F.greatest("first", F.lit(first_open)))
        return still.withColumn(SLIDE_COL, F.lit(self.slide_us).cast("long"))

    def ranked(self, runs: DataFrame) -> DataFrame:
        order = [F.col(self.count).desc(), *map(F.col, self.keys)]
        candidates = top_of_runs(runs, order, self.n, self.longest, "pane").withColumn("window_end", self.window_end(F.col("pane")))
        return top_n(candidates, ["window_end"], order, self.n).select("window_end", F.col("rank").cast("int").alias("rank"), *self.keys, self.count)


def exact_windows_live(rows: DataFrame, prepare: Callable[[DataFrame], DataFrame], what: Sliding, order: list[str] | None, out: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts, and rankings if asked for, of sliding windows, revised in every micro-batch under record watermarks.

    ``prepare`` turns a batch of ``rows`` into rows with the columns of ``order``, ``t``
    (the time), ``valid`` (false for unreadable rows, which go to ``quarantine``),
    ``counts`` (whether the row is to be counted) and the keys.  A row counts in each
    window that holds it and ends after its watermark; one too late for all of them
    goes to ``late``.

    Written to ``out`` (see ``Outputs``): ``counts``, revised counts to upsert by window
    end and keys, stored by runs of windows and read window by window (see ``Outputs.read``);
    with a ranking also its ``changes`` (see ``ranking_changes``) and ``closed``, the
    final ranking of each window that closed in this batch.  ``open`` is
    the job's state: one row per key and slide-long pane, as long as a window of it
    is open.  Windows are summed from it, so hundreds of them may share a row, and
    closed ones cost nothing.
    """
    outputs, keys = Outputs(out), what.keys

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = outputs.latest(spark, batch_id)
        first_open = what.first_open(latest)
        marked = with_watermark(prepare(batch), order, "t", latest, what.delay, F.col("valid"))
        last_end = pane_of(F.col("t"), what.slide) + what.size // what.slide
        first_end = F.greatest(pane_of(F.col("t"), what.slide) + 1, F.floor(F.col("watermark") / what.slide) + 1)
        marked = marked.withColumns({"first_end": first_end, "last_end": last_end}).persist()
        seen = marked.where("valid").agg(F.max("t")).first()[0]
        latest = max((t for t in (latest, seen) if t is not None), default=None)
        outputs.write("quarantine", marked.where("not valid").drop("t", "valid", "counts", "watermark", "first_end", "last_end"), batch_id)
        counted = marked.where("valid and counts")
        outputs.write("late", counted.where("first_end > last_end").drop("valid", "counts", "first_end", "last_end"), batch_id)

        types = dict(marked.dtypes)
        schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "first_end long, last_end long, n long"])
        before = outputs.state(spark, "open", schema, batch_id)
        new = counted.where("first_end <= last_end").groupBy(*keys, "first_end", "last_end").agg(F.count(F.lit(1)).alias("n"))
        ranges = before.unionByName(new).persist()
        runs = outputs.written("counts", what.runs(ranges, first_open), batch_id)
        still_open = what.first_open(latest)
        if what.n:
            ranking = what.ranked(runs).persist()
            outputs.write("changes", ranking_changes(what.ranked(what.runs(before, first_open)), ranking, "window_end"), batch_id)
            outputs.write("closed", ranking.where(F.col("window_end") < what.window_end(F.lit(still_open))) if latest is not None else ranking.where("false"), batch_id)
            ranking.unpersist()
        outputs.write("open", ranges.where(F.col("last_end") >= still_open), batch_id)
        outputs.commit(spark, batch_id, latest)
        for kept in (ranges, marked):
            kept.unpersist()

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def final_counts(out: str, spark: SparkSession, what: Sliding) -> DataFrame:
    """The last count that ``exact_windows_live`` published of every window and key."""
    counts = Outputs(out).read(spark, "counts")
    return counts.groupBy("window_end", *what.keys).agg(F.max_by(what.count, BATCH_COL).alias(what.count))


def final_ranking(out: str, spark: SparkSession, what: Sliding) -> DataFrame:
    """What ``exact_windows_live`` leaves once its stream has ended: closed windows as published, then those still open."""
    outputs = Outputs(out)
    last = spark.read.parquet(f"{outputs.path}/{PROGRESS}").agg(F.max(BATCH_COL), F.max("latest")).first()
    ranges = spark.read.parquet(f"{outputs.path}/open/{BATCH_COL}={last[0]}")
    still_open = what.ranked(what.runs(ranges, what.first_open(last[1])))
    return outputs.read(spark, "closed").drop(BATCH_COL).unionByName(still_open)


def exact_hours_live(rows: DataFrame, prepare: Callable[[DataFrame], DataFrame], order: list[str], out: str, checkpoint: str,
                     delay_s: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Rows and different values per UTC hour, under record watermarks.

    ``prepare`` gives rows as for ``exact_windows_live``, with ``value`` in place of a key.  A
    row counts if its hour ends after the watermark it meets.  After every batch
    the hours it changed are in ``counts`` (``window_end, n_rows, n_values``), to be
    upserted by window end; an hour is appended to ``closed`` when it closes.  The
    state, ``open``, has one row per value of an open hour.
    """
    outputs = Outputs(out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = outputs.latest(spark, batch_id)
        marked = with_watermark(prepare(batch), order, "t", latest, delay_s, F.col("valid")).withColumn("end", hour_end_seconds(F.col("t"))).persist()
        seen = marked.where("valid").agg(F.max("t")).first()[0]
        latest = max((t for t in (latest, seen) if t is not None), default=None)
        before = outputs.state(spark, "open", f"end long, value {dict(marked.dtypes)['value']}, n long", batch_id)
        new = marked.where("valid and counts and (watermark is null or end > watermark)")
        values = before.withColumn("new", F.lit(0)).unionByName(new.select("end", "value", F.lit(1).cast("long").alias("n"), F.lit(1).alias("new")))
        values = values.groupBy("end", "value").agg(F.sum("n").alias("n"), F.max("new").alias("new")).persist()
        hours = values.groupBy("end").agg(F.sum("n").alias("n_rows"), F.count("value").alias("n_values"), F.max("new").alias("new"))
        hours = hours.select(F.timestamp_seconds("end").alias("window_end"), "n_rows", "n_values", "new").persist()
        outputs.write("counts", hours.where("new = 1").drop("new"), batch_id)
        closes = 0 if latest is None else latest - delay_s
        outputs.write("closed", hours.where(F.unix_seconds("window_end") <= closes).drop("new"), batch_id)
        outputs.write("open", values.where(F.col("end") > closes).drop("new"), batch_id)
        outputs.commit(spark, batch_id, latest)
        for kept in (hours, values, marked):
            kept.unpersist()

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
