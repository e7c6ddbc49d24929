"""Final results of the streaming jobs, computed in batch over a log replayed in arrival order.

A streaming job with record-level watermarks leaves, once its input is
exhausted and every window has closed, a result that depends only on the
arrival order of its input: each row meets the watermark set by the rows
before it, and rows (or windows) already behind it are dropped.  These
functions compute exactly that result over a whole table, using
``arrival_watermark`` to give every row its watermark without a global sort,
and then the same operators as the batch jobs.  They serve for backfills, for
audits of a live job, and as the reference a live job must converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import hour_end_seconds
from shoplens.operators.lateness import arrival_watermark, keep_on_time, late_rows
from shoplens.plans import ads, logins, marketing, orders, pages, payments, traffic
from shoplens.plans.items import FIVE_MINUTES, HOUR
from shoplens.operators.ranking import top_n
from shoplens.operators.windows import hopping_counts
from shoplens.sources.behavior_feed import parse_feed
from shoplens.sources.tables import read_table

FEED_ORDER = ["broker_ts", "msg_partition", "msg_offset"]
LOGIN_DISORDER = 3
PAYMENT_DISORDER = 600
ORDER_GRACE = 3600


def feed_actions(feed: DataFrame, delay: int = 0) -> DataFrame:
    """Readable feed messages as action rows, each with the watermark it met.

    The watermark is the largest event time of earlier readable messages in
    (broker time, partition, offset) order, minus ``delay``.
    """
    parsed = parse_feed(feed)
    marked = arrival_watermark(parsed, FEED_ORDER, "epoch_s", delay=delay, counts=F.col("valid"))
    return marked.where("valid").select("msg_partition", "msg_offset", "user_id", "item_id", "category_id",
                                        "behavior", "epoch_s", "ts", "watermark")


def _hour_still_open(views: DataFrame) -> DataFrame:
    return views.where(F.col("watermark").isNull() | (hour_end_seconds(F.col("epoch_s")) > F.col("watermark")))


def feed_page_views(feed: DataFrame) -> DataFrame:
    """Page-view rows of the feed whose UTC hour was still open when they arrived."""
    actions = feed_actions(feed)
    return _hour_still_open(actions.where(F.col("behavior") == "pv"))


def hot_items_stream(feed: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES, n: int = 5) -> DataFrame:
    """Top ``n`` items per window from the feed; a view counts only in windows still open."""
    views = feed_actions(feed).where(F.col("behavior") == "pv")
    first_open = F.when(F.col("watermark").isNotNull(), F.floor(F.col("watermark") / slide) + 1)
    counts = hopping_counts(views, ["item_id"], "epoch_s", size, slide, first_end_pane=first_open,
                            out_count="view_count")
    counts = counts.select(F.timestamp_seconds("end").alias("window_end"), "item_id", "view_count")
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "view_count")


def page_views_stream(feed: DataFrame) -> DataFrame:
    """Hourly page views of the feed, late views dropped."""
    views = feed_page_views(feed)
    counts = views.groupBy(hour_end_seconds(F.col("epoch_s")).alias("_end")).agg(F.count(F.lit(1)).alias("pv_count"))
    return counts.select(F.timestamp_seconds("_end").alias("window_end"), "pv_count")


def unique_visitors_stream(feed: DataFrame) -> DataFrame:
    """Exact hourly visitors of the feed, late views dropped."""
    return traffic.unique_visitors_hourly(feed_page_views(feed))


def unique_visitors_bitmap_stream(feed: DataFrame) -> DataFrame:
    """Hourly distinct visitor offsets of the feed, late views dropped."""
    return traffic.unique_visitors_bitmap(feed_page_views(feed))


def unique_visitors_hll_stream(feed: DataFrame) -> DataFrame:
    """HyperLogLog hourly visitors of the feed, late views dropped."""
    return traffic.unique_visitors_hll(feed_page_views(feed))


def on_time(log: DataFrame, delay: int) -> DataFrame:
    """Rows of a ``seq``-ordered log not behind the watermark they met."""
    timed = log.where(F.col("epoch_s").isNotNull())
    return keep_on_time(arrival_watermark(timed, ["seq"], "epoch_s", delay=delay), "epoch_s").drop("watermark")


def ad_clicks_by_province_stream(clicks: DataFrame) -> DataFrame:
    """Capped province counts over the clicks that were on time (no allowed delay)."""
    return ads.ad_clicks_by_province(on_time(clicks, 0))


def login_fail_pairs_stream(log: DataFrame) -> DataFrame:
    return logins.login_fail_pairs(on_time(log, LOGIN_DISORDER))


def login_fail_bursts_stream(log: DataFrame) -> DataFrame:
    return logins.login_fail_bursts(on_time(log, LOGIN_DISORDER))


def login_fail_consecutive_stream(log: DataFrame) -> DataFrame:
    return logins.login_fail_consecutive(on_time(log, LOGIN_DISORDER))


def order_pay_timeout_stream(log: DataFrame) -> DataFrame:
    return orders.order_pay_timeout(on_time(log, 0))


def marketing_by_channel_final(feed: DataFrame, size_ms: int = marketing.HOUR_MS,
                               slide_ms: int = marketing.FIVE_SECONDS_MS) -> DataFrame:
    """Promotion events per channel, behavior and window; a late one misses only the windows already closed."""
    marked = arrival_watermark(feed, ["seq"], "epoch_ms")
    first_open = F.when(F.col("watermark").isNotNull(), F.floor(F.col("watermark") / slide_ms) + 1)
    counts = hopping_counts(marketing.promotion_events(marked), ["channel", "behavior"], "epoch_ms", size_ms, slide_ms,
                            first_end_pane=first_open, out_count="event_count")
    return counts.select(F.timestamp_millis("end").alias("window_end"), "channel", "behavior", "event_count")


def order_status_final(log: DataFrame, timeout: int = orders.PAY_WITHIN, grace: int = ORDER_GRACE) -> DataFrame:
    """The last status of every order, where an order is settled for good ``grace`` seconds after its deadline.

    An event later than that changes nothing and isn't shown: a pay after the
    timeout's grace, or a create that comes too long after its pay.
    """
    firsts = orders.order_status(on_time(log, grace), timeout)
    wait = F.unix_seconds("pay_ts") - F.unix_seconds("create_ts")
    status = (F.when(wait < -grace, "pay_without_create").when(wait >= timeout + grace, "timeout")
              .otherwise(F.col("status")))
    return firsts.withColumn("status", status).select(
        "order_id", "status",
        F.when(F.col("status") != "pay_without_create", F.col("create_ts")).alias("create_ts"),
        F.when(F.col("status") != "timeout", F.col("pay_ts")).alias("pay_ts"))


def tx_pay_reconcile_final(order_log: DataFrame, receipt_log: DataFrame, delay: int = PAYMENT_DISORDER) -> DataFrame:
    """Where every payment and receipt stands in the end; late ones stay unmatched."""
    order_rows, receipt_rows = (arrival_watermark(log.where(F.col("epoch_s").isNotNull()), ["seq"], "epoch_s", delay=delay)
                                for log in (order_log, receipt_log))
    paired = payments.tx_pay_reconcile(keep_on_time(order_rows, "epoch_s"), keep_on_time(receipt_rows, "epoch_s"))
    late_pays = payments.pays_of(late_rows(order_rows, "epoch_s"))
    late_pays = late_pays.withColumn("pay_ts", F.timestamp_seconds("pay_t")).drop("pay_t")
    late_receipts = payments.receipts_of(late_rows(receipt_rows, "epoch_s"))
    late_receipts = late_receipts.withColumn("receipt_ts", F.timestamp_seconds("receipt_t")).drop("receipt_t")
    return (paired.unionByName(late_pays.withColumn("outcome", F.lit("unmatched_pay")), allowMissingColumns=True)
            .unionByName(late_receipts.withColumn("outcome", F.lit("unmatched_receipt")), allowMissingColumns=True))


def hot_items_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items per sliding hour from the broker feed, as the live job ends up."""
    return hot_items_stream(read_table(spark, data_dir, "behavior_feed"))


def page_views_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views from the broker feed, as the live job ends up."""
    return page_views_stream(read_table(spark, data_dir, "behavior_feed"))


def unique_visitors_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly visitors from the broker feed, as the live job ends up."""
    return unique_visitors_stream(read_table(spark, data_dir, "behavior_feed"))


def unique_visitors_bitmap_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly visitor offsets from the broker feed: the final content of the keyed store."""
    return unique_visitors_bitmap_stream(read_table(spark, data_dir, "behavior_feed"))


def unique_visitors_hll_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog hourly visitors from the broker feed, as the live job ends up."""
    return unique_visitors_hll_stream(read_table(spark, data_dir, "behavior_feed"))


def hot_pages_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last revision of each window's top 3 pages; per-line watermarks make it equal the batch job."""
    return pages.hot_pages(read_table(spark, data_dir, "access_log"))


def ad_clicks_by_province_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped province counts per sliding hour, as the live job ends up."""
    return ad_clicks_by_province_stream(read_table(spark, data_dir, "ad_click_log"))


def login_fail_pairs_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-pair alerts with 3 s of tolerated disorder, as the live job ends up."""
    return login_fail_pairs_stream(read_table(spark, data_dir, "login_log"))


def login_fail_bursts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-burst alerts with 3 s of tolerated disorder, as the live job ends up."""
    return login_fail_bursts_stream(read_table(spark, data_dir, "login_log"))


def login_fail_consecutive_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-failure alerts with 3 s of tolerated disorder, as the live job ends up."""
    return login_fail_consecutive_stream(read_table(spark, data_dir, "login_log"))


def order_pay_timeout_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and timed-out creates over the order stream, as the live job ends up."""
    return order_pay_timeout_stream(read_table(spark, data_dir, "order_log"))


def marketing_by_channel_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing counts per channel, behavior and sliding hour once every window has closed."""
    return marketing_by_channel_final(read_table(spark, data_dir, "marketing_feed"))


def order_status_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last status of every order once the order stream has ended."""
    return order_status_final(read_table(spark, data_dir, "order_log"))


def tx_pay_reconcile_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every payment and receipt stands once both streams have ended."""
    return tx_pay_reconcile_final(read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "receipt_log"))


# DuckDB reference answers: a running max in arrival order gives each row's watermark.
_FEED_DUCKDB = r"""
WITH f AS (SELECT *, string_split(value, ',') AS p FROM behavior_feed),
g AS (SELECT *, len(p) >= 5
        AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
        AND regexp_full_match(p[3], '[+-]?[0-9]+') AND regexp_full_match(p[5], '[+-]?[0-9]+')
        AND try_cast(p[1] AS BIGINT) IS NOT NULL AND try_cast(p[2] AS BIGINT) IS NOT NULL
        AND try_cast(p[3] AS INTEGER) IS NOT NULL AND try_cast(p[5] AS BIGINT) IS NOT NULL
        AND try_cast(p[5] AS BIGINT) BETWEEN -62135596800 AND 253402300799 AS valid
      FROM f),
v AS (SELECT msg_partition, msg_offset, broker_ts, valid,
             CASE WHEN valid THEN CAST(p[1] AS BIGINT) END AS user_id,
             CASE WHEN valid THEN CAST(p[2] AS BIGINT) END AS item_id,
             CASE WHEN valid THEN p[4] END AS behavior,
             CASE WHEN valid THEN CAST(p[5] AS BIGINT) END AS t FROM g),
w AS (SELECT *, max(t) OVER (ORDER BY broker_ts, msg_partition, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM v),
pv AS (SELECT * FROM w WHERE valid AND behavior = 'pv')
"""

PAGE_VIEWS_STREAM_DUCKDB = _FEED_DUCKDB + """
SELECT make_timestamp((CAST(floor(t / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end, count(*) AS pv_count
FROM pv WHERE wm IS NULL OR (CAST(floor(t / 3600) AS BIGINT) + 1) * 3600 > wm GROUP BY 1
"""

UNIQUE_VISITORS_STREAM_DUCKDB = _FEED_DUCKDB + """
SELECT make_timestamp((CAST(floor(t / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM pv WHERE wm IS NULL OR (CAST(floor(t / 3600) AS BIGINT) + 1) * 3600 > wm GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_STREAM_DUCKDB = _FEED_DUCKDB + f"""
SELECT make_timestamp((CAST(floor(t / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT {traffic.VISITOR_OFFSET_DUCKDB}) AS uv_count
FROM pv WHERE wm IS NULL OR (CAST(floor(t / 3600) AS BIGINT) + 1) * 3600 > wm GROUP BY 1
"""

HOT_ITEMS_STREAM_DUCKDB = _FEED_DUCKDB + """,
e AS (SELECT item_id, CAST(floor(t / 300) AS BIGINT) + k AS pe, wm FROM pv, range(1, 13) r(k)),
c AS (SELECT pe, item_id, count(*) AS view_count FROM e WHERE wm IS NULL OR pe * 300 > wm GROUP BY pe, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY pe ORDER BY view_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(pe * 300 * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, view_count
FROM k WHERE rk <= 5
"""


def _on_time_duckdb(table: str, delay: int) -> str:
    return f"""
WITH base AS (
  SELECT * FROM (
    SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
    FROM {table} WHERE epoch_s IS NOT NULL)
  WHERE wm IS NULL OR epoch_s >= wm)
"""


def _swap_source(sql: str, table: str) -> str:
    """Point a batch reference query at the on-time rows instead of the raw table."""
    return sql.replace(f"FROM {table}", "FROM base")


def on_time_variant(sql: str, table: str, delay: int) -> str:
    body = _swap_source(sql.strip(), table)
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + _on_time_duckdb(table, delay).strip()[len("WITH "):] + ",\n" + body[len("WITH RECURSIVE "):]
    if body.upper().startswith("WITH"):
        return _on_time_duckdb(table, delay).rstrip() + ",\n" + body[len("WITH "):]
    return _on_time_duckdb(table, delay) + body


AD_CLICKS_BY_PROVINCE_STREAM_DUCKDB = on_time_variant(ads.AD_CLICKS_BY_PROVINCE_DUCKDB, "ad_click_log", 0)
LOGIN_FAIL_PAIRS_STREAM_DUCKDB = on_time_variant(logins.LOGIN_FAIL_PAIRS_DUCKDB, "login_log", LOGIN_DISORDER)
LOGIN_FAIL_CONSECUTIVE_STREAM_DUCKDB = on_time_variant(logins.LOGIN_FAIL_CONSECUTIVE_DUCKDB, "login_log",
                                                       LOGIN_DISORDER)
LOGIN_FAIL_BURSTS_STREAM_DUCKDB = on_time_variant(logins.LOGIN_FAIL_BURSTS_DUCKDB, "login_log", LOGIN_DISORDER)
ORDER_PAY_TIMEOUT_STREAM_DUCKDB = on_time_variant(orders.ORDER_PAY_TIMEOUT_DUCKDB, "order_log", 0)

MARKETING_BY_CHANNEL_FINAL_DUCKDB = """
WITH m AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM marketing_feed),
e AS (SELECT channel, behavior, (CAST(floor(epoch_ms / 5000) AS BIGINT) + k) * 5000 AS e, wm FROM m, range(1, 721) r(k)
      WHERE behavior IS DISTINCT FROM 'UNINSTALL')
SELECT make_timestamp(e * 1000) AS window_end, channel, behavior, count(*) AS event_count
FROM e WHERE wm IS NULL OR e > wm GROUP BY e, channel, behavior
"""

ORDER_STATUS_FINAL_DUCKDB = _on_time_duckdb("order_log", ORDER_GRACE) + """,
f AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
             min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
      FROM base WHERE event_type IN ('create', 'pay') GROUP BY 1),
s AS (SELECT *, CASE WHEN p IS NULL OR p - c >= 4500 THEN 'timeout'
                     WHEN c IS NULL OR p - c < -3600 THEN 'pay_without_create'
                     WHEN p - c < 900 THEN 'paid' ELSE 'paid_late' END AS status FROM f)
SELECT order_id, status, CASE WHEN status <> 'pay_without_create' THEN make_timestamp(c * 1000000) END AS create_ts,
       CASE WHEN status <> 'timeout' THEN make_timestamp(p * 1000000) END AS pay_ts
FROM s
"""

TX_PAY_RECONCILE_FINAL_DUCKDB = """
WITH o AS (SELECT *, epoch_s < max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS late
           FROM order_log WHERE epoch_s IS NOT NULL),
q AS (SELECT *, epoch_s < max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS late
      FROM receipt_log),
p AS (SELECT *, coalesce(late, false) AS l, row_number() OVER (PARTITION BY tx_id, coalesce(late, false) ORDER BY epoch_s, seq) AS k
      FROM o WHERE tx_id <> ''),
r AS (SELECT *, coalesce(late, false) AS l, row_number() OVER (PARTITION BY tx_id, coalesce(late, false) ORDER BY epoch_s, seq) AS k FROM q),
m AS (SELECT p.seq AS ps, r.seq AS rs FROM p JOIN r ON p.tx_id = r.tx_id AND p.k = r.k AND NOT p.l AND NOT r.l
      AND r.epoch_s - p.epoch_s BETWEEN -5 AND 3)
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, make_timestamp(p.epoch_s * 1000000) AS pay_ts, r.seq AS receipt_seq,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts, r.pay_channel,
       CASE WHEN r.seq IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS outcome
FROM p LEFT JOIN m ON m.ps = p.seq LEFT JOIN r ON r.seq = m.rs
UNION ALL
SELECT tx_id, NULL, NULL, NULL, seq, make_timestamp(epoch_s * 1000000), pay_channel, 'unmatched_receipt'
FROM r WHERE seq NOT IN (SELECT rs FROM m)
"""
