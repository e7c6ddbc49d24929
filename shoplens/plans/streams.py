"""Run the live streaming jobs over stored logs and read back what they emitted.

Each function streams one or two log tables from ``<data_dir>`` with
``trigger(availableNow=True)`` into a fresh folder under the session's
checkpoint folder, waits for the input to be consumed, and returns the rows
the job's sink holds.  Windows and deadlines that the final watermark has not
passed are still open and so not in the output, exactly as on a live stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import offset_hash
from shoplens.plans.payments import OUTCOMES
from shoplens.session import work_dir
from shoplens.sources.tables import read_table, table_path
from shoplens.streaming import alerts, live
from shoplens.streaming.arrivals import Outputs, current_rows, final_counts, final_ranking
from shoplens.streaming.sinks import read_batches
from shoplens.streaming.sources import log_stream

AVAILABLE_NOW = {"availableNow": True}
#: Micro-batches, with a restart after each, that a stored log is replayed in.
REPLAYED = 2


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A glob, so that a table stored as a single file streams like a folder of files.
    return log_stream(spark, table_path(data_dir, name) + "*", name)


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def in_arrival_order(log: DataFrame, name: str, arrival_col: str, batches: int, run: Callable[[DataFrame, str], list]) -> str:
    """Replay a stored log as ``batches`` micro-batches of equal spans of ``arrival_col``; returns the job's folder.

    Each span is landed as files once the one before is done, and ``run(stream,
    folder)`` starts the job's queries again, which go on from their checkpoints.
    """
    spark = log.sparkSession
    base = work_dir(spark, name)
    arrival = F.unix_micros(arrival_col) if dict(log.dtypes)[arrival_col].startswith("timestamp") else F.col(arrival_col).cast("long")
    low, high = (at or 0 for at in log.agg(F.min(arrival), F.max(arrival)).first())
    # Whole numbers, so that no row changes its batch by rounding; plain bounds, so that files skip other spans.
    starts = [low + -(-i * (high - low + 1) // batches) for i in range(batches)]
    landed = f"{base}/landed"
    for start, end in zip(starts, [*(s - 1 for s in starts[1:]), high]):
        log.where(arrival.between(start, end)).write.mode("append").parquet(landed)
        _wait(*run(spark.readStream.schema(log.schema).parquet(landed), base))
    return base


def hot_pages_run(spark: SparkSession, data_dir: str, batches: int) -> str:
    """Run the live hot-pages job over the access log; returns the folder of its outputs."""
    return in_arrival_order(read_table(spark, data_dir, "access_log"), "hot-pages", "seq", batches, lambda log, base: [
        live.hot_pages_live(log, f"{base}/out", f"{base}/ck", trigger=AVAILABLE_NOW)]) + "/out"


def _hot_items_run(spark: SparkSession, data_dir: str, batches: int) -> str:
    return in_arrival_order(read_table(spark, data_dir, "behavior_feed"), "hot-items", "broker_ts", batches, lambda feed, base: [
        live.hot_items_changelog_live(feed, f"{base}/out", f"{base}/ck", trigger=AVAILABLE_NOW)]) + "/out"


def _visitors_run(spark: SparkSession, data_dir: str, value: Column) -> Outputs:
    return Outputs(in_arrival_order(read_table(spark, data_dir, "behavior_feed"), "visitors", "broker_ts", REPLAYED, lambda feed, base: [
        live.visitors_exact_live(feed, f"{base}/out", f"{base}/ck", value, trigger=AVAILABLE_NOW)]) + "/out")


def _latest_hours(spark: SparkSession, outputs: Outputs, column: str, name: str) -> DataFrame:
    """The last count published of every hour."""
    counts = outputs.read(spark, "counts")
    return counts.groupBy("window_end").agg(F.max_by(column, "batch_id").alias(name))


def hot_pages_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of the top-3 pages, from the live job run over ten tenths of the access log in turn."""
    changes = Outputs(hot_pages_run(spark, data_dir, 10)).read(spark, "changes").where("op <> '-'")
    return changes.select((F.col("batch_id") + 1).cast("int").alias("batch"), "window_end", "rank", "url", "view_count")


def hot_pages_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-3 pages that the live job leaves when the access log ends."""
    return final_ranking(hot_pages_run(spark, data_dir, REPLAYED), spark, live.HOT_PAGES)


def hot_items_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-5 items that the live job leaves when the broker feed ends."""
    return final_ranking(_hot_items_run(spark, data_dir, REPLAYED), spark, live.HOT_ITEMS)


def hot_items_changelog_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-5 items per sliding hour, rebuilt from the '+' and '-' rows that the live job published."""
    return current_rows(Outputs(_hot_items_run(spark, data_dir, REPLAYED)).read(spark, "changes").drop("batch_id"))


def page_views_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views as the live job leaves them when the broker feed ends."""
    return _latest_hours(spark, _visitors_run(spark, data_dir, F.lit(1)), "n_rows", "pv_count")


def unique_visitors_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly visitors as the live job leaves them when the broker feed ends."""
    return _latest_hours(spark, _visitors_run(spark, data_dir, F.col("user_id")), "n_values", "uv_count")


def unique_visitors_bitmap_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly different visitor offsets as the live job leaves them when the broker feed ends."""
    return _latest_hours(spark, _visitors_run(spark, data_dir, offset_hash(F.col("user_id"), bits=29)), "n_values", "uv_count")


def hot_items_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the top-5 item ranking as the broker feed's counts change: op '+' or '-'."""
    return Outputs(_hot_items_run(spark, data_dir, REPLAYED)).read(spark, "changes").where("op <> '='")


def hot_items_from_file_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 items per sliding hour, streaming the action log's files."""
    base = work_dir(spark, "hot-items-files")
    _wait(live.hot_items_files_live(_stream(spark, data_dir, "user_behavior"), f"{base}/out", f"{base}/ck", trigger=AVAILABLE_NOW))
    return final_ranking(f"{base}/out", spark, live.HOT_ITEMS)


def marketing_by_channel_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing counts per channel, behavior and sliding hour, as the live job published them last."""
    base = work_dir(spark, "marketing-channel")
    _wait(live.marketing_live(_stream(spark, data_dir, "marketing_events"), f"{base}/out", f"{base}/ck", trigger=AVAILABLE_NOW))
    return final_counts(f"{base}/out", spark, live.MARKETING)


def marketing_total_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total marketing events per sliding hour, as the live job published them last."""
    base, total = work_dir(spark, "marketing-total"), replace(live.MARKETING, keys=())
    _wait(live.marketing_live(_stream(spark, data_dir, "marketing_events"), f"{base}/out", f"{base}/ck", total, trigger=AVAILABLE_NOW))
    named = (F.lit("total").alias(c) for c in ("channel", "behavior"))
    return final_counts(f"{base}/out", spark, total).select("window_end", *named, "event_count")


def marketing_by_channel_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing counts as the live job leaves them when the event feed ends, lateness judged event by event."""
    base = in_arrival_order(read_table(spark, data_dir, "marketing_feed"), "marketing-feed", "seq", REPLAYED, lambda feed, base: [
        live.marketing_live(feed, f"{base}/out", f"{base}/ck", order=["seq"], trigger=AVAILABLE_NOW)])
    return final_counts(f"{base}/out", spark, live.MARKETING)


def order_status_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status revisions from the order stream; the last row per order is its status."""
    base = work_dir(spark, "order-status")
    _wait(alerts.order_status_live(_stream(spark, data_dir, "order_log"), f"{base}/out", f"{base}/ck",
                                   trigger=AVAILABLE_NOW))
    return read_batches(spark, f"{base}/out").drop("batch_id")


def tx_pay_match_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay/receipt pairs in the [-3 s, +5 s] band, joined as two streams."""
    base = work_dir(spark, "tx-match")
    _wait(live.tx_pay_match_live(_stream(spark, data_dir, "order_log"), _stream(spark, data_dir, "receipt_log"),
                                 f"{base}/out", f"{base}/ck", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/out")


def tx_pay_reconcile_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one matches, and unmatched pays and receipts whose wait has ended, from the two logs as streams."""
    base = work_dir(spark, "tx-reconcile")
    _wait(alerts.tx_pay_reconcile_live(_stream(spark, data_dir, "order_log"), _stream(spark, data_dir, "receipt_log"),
                                       f"{base}/out", f"{base}/ck", trigger=AVAILABLE_NOW))
    outputs = [read_batches(spark, f"{base}/out/{outcome}").drop("batch_id") for outcome in OUTCOMES]
    return outputs[0].unionByName(outputs[1]).unionByName(outputs[2])
