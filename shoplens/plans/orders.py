"""Order payment monitoring: create-to-pay timeouts and a four-way order outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.followed_by import next_target
from shoplens.sources.tables import read_table

PAY_WITHIN = 900


def order_pay_timeout(orders: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """One row per create: 'paid' by its first later pay if under ``within`` s, else 'timeout'.

    Later means later in (time, seq) order, so a pay in the same second with a
    larger seq counts.  A timeout is stamped at create time + ``within``.  A
    pay with no earlier create gives nothing; repeated creates each give a row.
    """
    timed = orders.where(F.col("epoch_s").isNotNull())
    creates = next_target(timed, ["order_id"], "epoch_s", "seq",
                          F.col("event_type") == "create", F.col("event_type") == "pay", within)
    paid = F.col("next_t").isNotNull() & (F.col("next_t") - F.col("epoch_s") < within)
    return creates.select(
        F.col("seq").alias("create_seq"), "order_id",
        F.when(paid, "paid").otherwise("timeout").alias("result"),
        F.timestamp_seconds(F.when(paid, F.col("next_t")).otherwise(F.col("epoch_s") + within)).alias("result_ts"),
        F.when(paid, F.col("next_seq")).alias("pay_seq"),
    )


def split_pay_timeout(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(paid orders for the main output, timeouts for the timeout output)."""
    return results.where(F.col("result") == "paid"), results.where(F.col("result") == "timeout")


def order_status(orders: DataFrame, timeout: int = PAY_WITHIN) -> DataFrame:
    """One outcome per order from its earliest create and earliest pay.

    'paid' if the pay is before create + ``timeout`` (including a pay stamped
    before its create), 'paid_late' otherwise, 'timeout' with no pay,
    'pay_without_create' with no create.  A plain aggregation: duplicates and
    busy orders are absorbed by map-side partial aggregation.
    """
    events = orders.where(F.col("epoch_s").isNotNull() & F.col("event_type").isin("create", "pay"))
    firsts = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("epoch_s"))).alias("_c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("epoch_s"))).alias("_p"),
    )
    c, p = F.col("_c"), F.col("_p")
    status = (F.when(c.isNotNull() & p.isNotNull() & (p < c + timeout), "paid")
              .when(c.isNotNull() & p.isNotNull(), "paid_late")
              .when(c.isNotNull(), "timeout")
              .otherwise("pay_without_create"))
    return firsts.select("order_id", status.alias("status"),
                         F.timestamp_seconds(c).alias("create_ts"), F.timestamp_seconds(p).alias("pay_ts"))


def split_order_status(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(paid orders for the main output, every other outcome for the side output)."""
    return statuses.where(F.col("status") == "paid"), statuses.where(F.col("status") != "paid")


def order_pay_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order create matched to its first later pay, or timed out after 15 minutes."""
    return order_pay_timeout(read_table(spark, data_dir, "order_log"))


def order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per order: paid, paid_late, timeout or pay_without_create."""
    return order_status(read_table(spark, data_dir, "order_log"))


ORDER_PAY_TIMEOUT_DUCKDB = """
WITH o AS (SELECT * FROM order_log WHERE epoch_s IS NOT NULL),
c AS (SELECT * FROM o WHERE event_type = 'create'),
m AS (
  SELECT c.seq AS create_seq, c.order_id, c.epoch_s AS ct,
         arg_min(p.epoch_s, (p.epoch_s, p.seq)) AS pt, arg_min(p.seq, (p.epoch_s, p.seq)) AS ps
  FROM c LEFT JOIN o p ON p.order_id = c.order_id AND p.event_type = 'pay'
       AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
  GROUP BY 1, 2, 3)
SELECT create_seq, order_id,
       CASE WHEN pt IS NOT NULL AND pt - ct < 900 THEN 'paid' ELSE 'timeout' END AS result,
       make_timestamp((CASE WHEN pt IS NOT NULL AND pt - ct < 900 THEN pt ELSE ct + 900 END) * 1000000) AS result_ts,
       CASE WHEN pt IS NOT NULL AND pt - ct < 900 THEN ps END AS pay_seq
FROM m
"""

ORDER_STATUS_DUCKDB = """
WITH f AS (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
         min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
  FROM order_log WHERE epoch_s IS NOT NULL AND event_type IN ('create', 'pay') GROUP BY 1)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
FROM f
"""
