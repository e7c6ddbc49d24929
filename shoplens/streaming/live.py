"""Live jobs on Structured Streaming: windowed counts, rankings, visitor stores, joins.

Each ``*_live`` function wires a streaming DataFrame to its sinks and starts
the query (or queries); it returns them so the caller can wait, stop or
monitor.  Every query has its own checkpoint folder, so a stopped job resumes
where it left off, and every sink is exactly-once: Spark's file sink, or a
``foreachBatch`` writer that replaces its own batch folder on a retry.

Watermarks are Spark's: the largest event time seen in earlier micro-batches
minus the allowed delay.  Windows close, and their final rows are written,
once the watermark passes their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.text import offset_hash
from shoplens.operators.ranking import top_n
from shoplens.sources.access_log import parse_lines
from shoplens.sources.behavior_feed import parse_feed
from shoplens.streaming.arrivals import Sliding, exact_hours_live, exact_windows_live
from shoplens.streaming.sinks import KeyedStore, write_batch

# Stores that a micro-batch reads back are snapshotted every this many
# batches, so a read never scans more than this many batches of changes.
SNAPSHOT_EVERY = 20


def _start(frame_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = frame_writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def quarantine_feed(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append unreadable feed messages (partition, offset, broker time, raw value) to ``path``."""
    bad = parse_feed(feed).where(~F.col("valid")).select("msg_partition", "msg_offset", "broker_ts", "value")
    return _start(bad.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def feed_page_views(feed: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Readable page-view rows of the feed, with Spark's event-time watermark on ``ts``."""
    parsed = parse_feed(feed)
    return parsed.where(F.col("valid") & (F.col("behavior") == "pv")).withWatermark("ts", delay)


def ranking_live(views: DataFrame, out: str, checkpoint: str, size: str = "1 hour", slide: str = "5 minutes",
                 n: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Append each window's top ``n`` items to ``out/ranking`` when the window closes.

    ``views`` is a watermarked stream of page-view rows with ``ts`` and
    ``item_id``.  In append mode a window's final counts arrive in one
    micro-batch, so ranking inside the batch is complete.
    """
    counts = views.groupBy(F.window("ts", size, slide), "item_id").agg(F.count(F.lit(1)).alias("view_count"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        closed = batch.select(F.col("window.end").alias("window_end"), "item_id", "view_count")
        ranked = top_n(closed, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n)
        write_batch(ranked.select("window_end", F.col("rank").cast("int"), "item_id", "view_count"),
                    f"{out}/ranking", batch_id)

    return _start(counts.writeStream.outputMode("append").foreachBatch(rank), checkpoint, trigger)


def hot_items_live(feed: DataFrame, out: str, checkpoint: str, size: str = "1 hour", slide: str = "5 minutes",
                   n: int = 5, delay: str = "0 seconds", trigger: dict | None = None) -> list[StreamingQuery]:
    """The live hot-items job on the broker feed: rankings per closed window, bad messages quarantined."""
    ranking = ranking_live(feed_page_views(feed, delay), out, f"{checkpoint}/ranking", size, slide, n, trigger)
    bad = quarantine_feed(feed, f"{out}/quarantine", f"{checkpoint}/quarantine", trigger)
    return [ranking, bad]


FEED_ORDER = ["broker_ts", "msg_partition", "msg_offset"]


def _feed_rows(value: Column):
    """Turns feed messages into rows for the jobs under record watermarks; page views count, by ``value``."""
    def prepare(messages: DataFrame) -> DataFrame:
        return parse_feed(messages).select(*FEED_ORDER, "value", F.col("epoch_s").alias("t"), "valid", F.col("behavior").eqNullSafe("pv").alias("counts"), value)

    return prepare


HOT_ITEMS = Sliding(("item_id",), 3600, 300, 5)
HOT_PAGES = Sliding(("url",), 600, 5, 3, delay=61)  # 1 s of disorder and 60 s of lateness
MARKETING = Sliding(("channel", "behavior"), 3_600_000, 5000, per_second=1000, count="event_count")


def hot_items_changelog_live(feed: DataFrame, out: str, checkpoint: str, what: Sliding = HOT_ITEMS, trigger: dict | None = None) -> StreamingQuery:
    """The hot-items ranking with its revisions, lateness judged message by message in broker order (see ``exact_windows_live``)."""
    return exact_windows_live(feed, _feed_rows(F.col("item_id")), what, FEED_ORDER, out, checkpoint, trigger)


def hot_items_files_live(actions: DataFrame, out: str, checkpoint: str, what: Sliding = HOT_ITEMS, trigger: dict | None = None) -> StreamingQuery:
    """The hot-items ranking over files of the action log, which don't say in which order their rows arrived."""
    def prepare(rows: DataFrame) -> DataFrame:
        return rows.select("user_id", "item_id", F.col("epoch_s").alias("t"), F.col("epoch_s").isNotNull().alias("valid"), F.col("behavior").eqNullSafe("pv").alias("counts"))

    return exact_windows_live(actions, prepare, what, None, out, checkpoint, trigger)


def hot_pages_live(log: DataFrame, out: str, checkpoint: str, what: Sliding = HOT_PAGES, trigger: dict | None = None) -> StreamingQuery:
    """The live hot-pages job, lateness judged line by line in ``seq`` order (see ``exact_windows_live``)."""
    from shoplens.plans.pages import page_requests

    def prepare(lines: DataFrame) -> DataFrame:
        return parse_lines(lines).select("seq", "line", "ip", "url", F.unix_seconds("ts").alias("t"), "valid", page_requests().alias("counts"))

    return exact_windows_live(log, prepare, what, ["seq"], out, checkpoint, trigger)


def marketing_live(events: DataFrame, out: str, checkpoint: str, what: Sliding = MARKETING, order: list[str] | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Marketing events (uninstalls excluded) per sliding window, by any of channel and behavior."""
    def prepare(rows: DataFrame) -> DataFrame:
        counts = ~F.col("behavior").eqNullSafe("UNINSTALL")
        return rows.select(*(order or []), "channel", "behavior", F.col("epoch_ms").alias("t"), F.col("epoch_ms").isNotNull().alias("valid"), counts.alias("counts"))

    return exact_windows_live(events, prepare, what, order, out, checkpoint, trigger)


def visitors_exact_live(feed: DataFrame, out: str, checkpoint: str, value: Column, delay_s: int = 0,
                        trigger: dict | None = None) -> StreamingQuery:
    """Hourly page views, and how many different ``value`` they have, with lateness judged message by message."""
    def prepare(messages: DataFrame) -> DataFrame:
        return _feed_rows(value.alias("counted"))(messages).drop("value").withColumnRenamed("counted", "value")

    return exact_hours_live(feed, prepare, FEED_ORDER, out, checkpoint, delay_s, trigger)


def page_views_live(feed: DataFrame, out: str, checkpoint: str, delay: str = "0 seconds",
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each UTC hour's page views when the hour closes."""
    hourly = (feed_page_views(feed, delay).groupBy(F.window("ts", "1 hour"))
              .agg(F.count(F.lit(1)).alias("pv_count"))
              .select(F.col("window.end").alias("window_end"), "pv_count"))
    return _start(hourly.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def unique_visitors_live(feed: DataFrame, out: str, checkpoint: str, delay: str = "0 seconds",
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each hour's exact visitors when it closes: per (hour, user) first, then per hour."""
    per_user = feed_page_views(feed, delay).groupBy(F.window("ts", "1 hour"), "user_id").agg(F.count(F.lit(1)))
    hourly = (per_user.groupBy("window").agg(F.count(F.lit(1)).alias("uv_count"))
              .select(F.col("window.end").alias("window_end"), "uv_count"))
    return _start(hourly.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def visitors_hll_live(feed: DataFrame, store_path: str, checkpoint: str, delay: str = "0 seconds",
                      rsd: float = 0.01, trigger: dict | None = None) -> StreamingQuery:
    """Keep each hour's HyperLogLog visitor estimate current in a store keyed by window end."""
    est = (feed_page_views(feed, delay).groupBy(F.window("ts", "1 hour"))
           .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")))
    store = KeyedStore(store_path, ["window_end"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.select(F.col("window.end").alias("window_end"), "uv_estimate"), batch_id)

    return _start(est.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def visitors_bitmap_live(feed: DataFrame, store_path: str, checkpoint: str, delay: str = "0 seconds",
                         bits: int = 29, trigger: dict | None = None) -> StreamingQuery:
    """Keep each hour's distinct visitor-offset count current in a store keyed by window end.

    State holds one 32,768-bit chunk per (hour, chunk) in use; each
    micro-batch upserts the changed chunks and recounts only the hours it
    touched.  Replaying a micro-batch rewrites the same rows.
    """
    views = feed_page_views(feed, delay).withColumn("_off", offset_hash(F.col("user_id"), bits=bits))
    chunks = (views.groupBy(F.window("ts", "1 hour"), F.bitmap_bucket_number("_off").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_off")).alias("bits")))
    chunk_store = KeyedStore(f"{store_path}/chunks", ["window_end", "chunk"], snapshot_every=SNAPSHOT_EVERY)
    count_store = KeyedStore(f"{store_path}/counts", ["window_end"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(F.col("window.end").alias("window_end"), "chunk", "bits")
        chunk_store.upsert(changed, batch_id)
        touched = changed.select("window_end").distinct()
        counts = (chunk_store.read(spark, only=None).join(touched, "window_end", "left_semi")
                  .groupBy("window_end").agg(F.sum(F.bitmap_count("bits")).cast("long").alias("uv_count")))
        count_store.upsert(counts, batch_id)

    return _start(chunks.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def tx_pay_match_live(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str,
                      lower: int = -3, upper: int = 5, delay: str = "10 seconds",
                      trigger: dict | None = None) -> StreamingQuery:
    """Stream-stream inner join of pays and receipts within the time band.

    The equality on the transaction id plus the band lets Spark bound the
    join state by the watermarks.
    """
    pays = (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "") & F.col("epoch_s").isNotNull())
            .select(F.col("tx_id").alias("p_tx"), "order_id", F.col("seq").alias("pay_seq"),
                    F.timestamp_seconds("epoch_s").alias("pay_ts"))
            .withWatermark("pay_ts", delay))
    recs = (receipts.select(F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"),
                            F.timestamp_seconds("epoch_s").alias("receipt_ts"), "pay_channel")
            .withWatermark("receipt_ts", delay))
    cond = ((F.col("p_tx") == F.col("r_tx"))
            & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {-lower} SECONDS"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {upper} SECONDS")))
    joined = pays.join(recs, cond, "inner").select(
        F.col("p_tx").alias("tx_id"), "order_id", "pay_seq", "pay_ts", "receipt_seq", "receipt_ts", "pay_channel")
    return _start(joined.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)
