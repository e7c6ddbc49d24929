"""Live keyed alerts on Structured Streaming: login failures, order payments, click caps.

Each job maps a log's rows to (key, t, seq, kind, a, b) events, runs them
through ``OrderedPatternProcessor`` with ``transformWithState`` (state
in RocksDB, event-time timers) and appends the results to Parquet sinks.
Rows behind the watermark never reach the processor; ``late_rows_live``
collects them in a side output.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.functions.time import duration_seconds, epoch_day_at_offset
from shoplens.streaming import processors as P
from shoplens.streaming.settled import order_status_live, tx_pay_reconcile_live
from shoplens.streaming.sinks import read_batches, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Ship the processor and pattern classes with the job itself, so Python
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(P)


def _begin(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query whose state is in RocksDB, as transformWithState needs it.

    A query takes the session's settings when it starts, so the session gets its own
    state store back at once.
    """
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB)
    try:
        writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_pattern(events: DataFrame, keys: list[str], pattern: P.Pattern, delay: str | None,
                chained: bool = False) -> DataFrame:
    """Streaming rows of ``pattern`` output per key, events taken in (t, seq) order.

    With ``delay`` None, the events have a watermark already (see ``_timed``).
    With ``chained``, the output's ``event_ts`` carries the watermark on, so a
    windowed aggregation can follow in the same query.
    """
    staged = events if delay is None else _timed(events, delay)
    return (staged.groupBy(*keys)
            .transformWithState(P.OrderedPatternProcessor(pattern), P.OUTPUT_SCHEMA, "append", "EventTime",
                                eventTimeColumnName="event_ts" if chained else ""))


def _timed(events: DataFrame, delay: str) -> DataFrame:
    return events.withColumn("_ts", F.timestamp_seconds("t")).withWatermark("_ts", delay)


def _events(df: DataFrame, kind: Column, a: Column | None = None, b: Column | None = None) -> DataFrame:
    return df.withColumn("t", F.col("epoch_s")).withColumn("kind", kind) \
        .withColumn("a", (a if a is not None else F.lit(None)).cast("string")) \
        .withColumn("b", (b if b is not None else F.lit(None)).cast("string"))


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return _begin(df.writeStream.format("parquet").option("path", path), df.sparkSession, checkpoint, trigger)


def login_alerts(logins: DataFrame, pattern: P.Pattern, delay: str = "3 seconds") -> DataFrame:
    """Alerts of ``pattern`` per user; a failure is state exactly 'fail'."""
    ev = _events(logins.where(F.col("epoch_s").isNotNull()),
                 F.when(F.col("state") == "fail", "hit").otherwise("other"))
    out = run_pattern(ev.select("user_id", "t", "seq", "kind", "a", "b"), ["user_id"], pattern, delay)
    return out.select(F.col("key").cast("long").alias("user_id"), "first_seq", "last_seq",
                      F.timestamp_seconds("first_t").alias("first_fail_ts"),
                      F.timestamp_seconds("last_t").alias("last_fail_ts"),
                      F.col("n").cast("int").alias("fail_count"))


def login_fail_pairs_live(logins, out, checkpoint, within=2, delay="3 seconds", trigger=None):
    alerts = login_alerts(logins, P.StrictRun(2, within, True, "pair"), delay)
    alerts = alerts.drop("fail_count").withColumn("message", F.lit(f"login fail in {within} seconds"))
    return _sink(alerts, out, checkpoint, trigger)


def login_fail_consecutive_live(logins, out, checkpoint, times=3, within=5, delay="3 seconds", trigger=None):
    return _sink(login_alerts(logins, P.StrictRun(times, within, False, "run"), delay), out, checkpoint, trigger)


def login_fail_bursts_live(logins, out, checkpoint, within=2, min_fails=2, delay="3 seconds", trigger=None):
    alerts = login_alerts(logins, P.AnchoredBurst(within, min_fails, "burst"), delay)
    alerts = alerts.withColumn("message", F.format_string(f"login fail in {within}s for %d times", "fail_count"))
    return _sink(alerts, out, checkpoint, trigger)


def order_pay_timeout_live(orders: DataFrame, out: str, checkpoint: str, within: int = 900,
                           delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Paid creates to ``out/paid`` and timeouts (at their deadline) to ``out/timeout``."""
    ev = _events(orders.where(F.col("epoch_s").isNotNull()), F.col("event_type"))
    res = run_pattern(ev.select("order_id", "t", "seq", "kind", "a", "b"), ["order_id"], P.PayTimeout(within), delay)
    rows = res.select(F.col("first_seq").alias("create_seq"), F.col("key").cast("long").alias("order_id"),
                      F.col("label").alias("result"), F.timestamp_seconds("last_t").alias("result_ts"),
                      F.col("last_seq").alias("pay_seq"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where("result = 'paid'"), f"{out}/paid", batch_id)
        write_batch(batch.where("result = 'timeout'"), f"{out}/timeout", batch_id)
        batch.unpersist()

    return _begin(rows.writeStream.foreachBatch(route), rows.sparkSession, checkpoint, trigger)


def click_cap_live(clicks: DataFrame, out: str, checkpoint: str, limit: int = 100, offset_hours: int = 8,
                   delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Accepted clicks to ``out/accepted`` and blacklist warnings to ``out/warnings`` as they occur.

    Counters are keyed by (user, ad, local day) and dropped once the
    watermark passes the end of that day.
    """
    day = epoch_day_at_offset(F.col("epoch_s"), offset_hours)
    day_end = (F.floor((F.col("epoch_s") + offset_hours * 3600) / 86400) + 1) * 86400 - offset_hours * 3600
    ev = _events(clicks.withColumn("day", day), F.lit("click"), a=day_end, b=F.col("province"))
    res = run_pattern(ev.select("user_id", "ad_id", "day", "t", "seq", "kind", "a", "b"),
                      ["user_id", "ad_id", "day"], P.DailyCap(limit), delay)
    parts = F.split("key", r"\|")
    rows = res.select(F.get(parts, 0).cast("long").alias("user_id"), F.get(parts, 1).cast("long").alias("ad_id"),
                      F.get(parts, 2).cast("date").alias("day"), "label", F.col("first_seq").alias("seq"),
                      F.timestamp_seconds("first_t").alias("ts"), F.col("note"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where("label = 'accepted'").select("seq", "user_id", "ad_id", F.col("note").alias("province"),
                                                             "ts", "day"), f"{out}/accepted", batch_id)
        write_batch(batch.where("label = 'warning'").select("user_id", "ad_id", "day", F.col("seq").alias("warning_seq"),
                                                            F.col("ts").alias("warning_ts"),
                                                            F.col("note").alias("message")), f"{out}/warnings", batch_id)
        batch.unpersist()

    return _begin(rows.writeStream.foreachBatch(route), rows.sparkSession, checkpoint, trigger)


def late_rows_live(log: DataFrame, t_col: str, delay_s: int, out: str, checkpoint: str,
                   trigger: dict | None = None, compare_col: str | None = None) -> StreamingQuery:
    """Side output of rows behind the watermark of the batches before them.

    Each micro-batch records its largest event time under its batch id; a
    row is late when ``compare_col`` (the event time itself by default, or
    e.g. the end of the row's last window) is below the largest time of
    earlier batches minus ``delay_s``, which is how Spark's own watermark
    drops rows and windows.
    """
    compare_col = compare_col or t_col
    maxima = f"{out}/_maxima"

    def classify(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_batches(spark, maxima)
        prior = None
        if seen is not None:
            prior = seen.where(F.col("batch_id") < batch_id).agg(F.max("max_t")).first()[0]
        write_batch(batch.agg(F.max(t_col).alias("max_t")), maxima, batch_id)
        behind = F.col(compare_col) <= F.lit(prior - delay_s) if prior is not None else F.lit(False)
        if compare_col == t_col and prior is not None:
            behind = F.col(t_col) < F.lit(prior - delay_s)
        write_batch(batch.where(behind), f"{out}/rows", batch_id)

    writer = log.writeStream.foreachBatch(classify).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def ad_clicks_by_province_live(clicks: DataFrame, out: str, checkpoint: str, limit: int = 100,
                               offset_hours: int = 8, size: str = "1 hour", slide: str = "5 minutes",
                               delay: str = "0 seconds", trigger: dict | None = None) -> list[StreamingQuery]:
    """The live ad statistics job: capped clicks per province per sliding window.

    The daily cap runs in the stateful processor and its accepted clicks flow,
    with their event times, straight into a windowed count in the same query
    (``out/provinces``, appended as windows close).  Blacklist warnings go to
    ``out/cap/warnings`` as they occur and clicks behind the watermark to
    ``out/late``.
    """
    day_end = (F.floor((F.col("epoch_s") + offset_hours * 3600) / 86400) + 1) * 86400 - offset_hours * 3600
    ev = _events(clicks.withColumn("day", epoch_day_at_offset(F.col("epoch_s"), offset_hours)), F.lit("click"),
                 a=day_end, b=F.col("province"))
    capped = run_pattern(ev.select("user_id", "ad_id", "day", "t", "seq", "kind", "a", "b"),
                         ["user_id", "ad_id", "day"], P.DailyCap(limit), delay, chained=True)
    counts = (capped.where(F.col("label") == "accepted")
              .groupBy(F.window("event_ts", size, slide), F.col("note").alias("province"))
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(F.col("window.end").alias("window_end"), "province", "click_count"))
    provinces = _sink(counts, f"{out}/provinces", f"{checkpoint}/provinces", trigger)
    warnings = click_cap_live(clicks, f"{out}/cap", f"{checkpoint}/cap", limit, offset_hours, delay, trigger)
    delay_s = duration_seconds(delay)
    late = late_rows_live(clicks, "epoch_s", delay_s, f"{out}/late", f"{checkpoint}/late", trigger)
    return [provinces, warnings, late]
