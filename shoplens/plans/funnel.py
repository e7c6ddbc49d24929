"""Hourly behaviour funnel: how many views, carts, favourites and purchases each hour brings.

Per UTC hour of the event time: rows of each behaviour (exact values 'pv',
'cart', 'fav', 'buy'; dirty spellings are left out), distinct viewers and
distinct buyers, and the share of viewers who also bought within the hour.
One pass: rows are first reduced per (hour, user) to the behaviours that user
showed, so the distinct counts need no second scan and a busy hour is spread
over many tasks by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import hour_end_seconds
from shoplens.sources.tables import read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")


def behavior_funnel_hourly(actions: DataFrame) -> DataFrame:
    """(window_end, views, carts, favs, buys, viewers, buyers, viewer_buy_rate)."""
    timed = actions.where(F.col("epoch_s").isNotNull() & F.col("behavior").isin(*BEHAVIORS))
    timed = timed.withColumn("_end", hour_end_seconds(F.col("epoch_s")))
    per_user = timed.groupBy("_end", "user_id").agg(
        *[F.count(F.when(F.col("behavior") == b, 1)).alias(f"_{b}") for b in BEHAVIORS])
    hours = per_user.groupBy("_end").agg(
        F.sum("_pv").cast("long").alias("views"),
        F.sum("_cart").cast("long").alias("carts"),
        F.sum("_fav").cast("long").alias("favs"),
        F.sum("_buy").cast("long").alias("buys"),
        F.count(F.when(F.col("_pv") > 0, 1)).alias("viewers"),
        F.count(F.when(F.col("_buy") > 0, 1)).alias("buyers"),
        F.count(F.when((F.col("_pv") > 0) & (F.col("_buy") > 0), 1)).alias("_viewer_buyers"),
    )
    rate = F.when(F.col("viewers") > 0, F.col("_viewer_buyers") / F.col("viewers"))
    return hours.select(F.timestamp_seconds("_end").alias("window_end"), "views", "carts", "favs", "buys",
                        "viewers", "buyers", rate.cast("double").alias("viewer_buy_rate"))


def behavior_funnel_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, favourites, purchases, viewers, buyers and viewer-to-buyer rate per UTC hour."""
    return behavior_funnel_hourly(read_table(spark, data_dir, "user_behavior"))


BEHAVIOR_FUNNEL_HOURLY_DUCKDB = """
WITH t AS (SELECT (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS e, user_id, behavior FROM user_behavior
           WHERE epoch_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')),
u AS (SELECT e, user_id, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
             count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
      FROM t GROUP BY e, user_id)
SELECT make_timestamp(e * 1000000) AS window_end, sum(pv)::BIGINT AS views, sum(cart)::BIGINT AS carts,
       sum(fav)::BIGINT AS favs, sum(buy)::BIGINT AS buys, count(*) FILTER (WHERE pv > 0) AS viewers,
       count(*) FILTER (WHERE buy > 0) AS buyers,
       CASE WHEN count(*) FILTER (WHERE pv > 0) > 0
            THEN (count(*) FILTER (WHERE pv > 0 AND buy > 0))::DOUBLE / count(*) FILTER (WHERE pv > 0) END
         AS viewer_buy_rate
FROM u GROUP BY e
"""
