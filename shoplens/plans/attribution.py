"""Which promotion channels convert: purchases credited to the channel that last reached the buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sequences import carry_forward
from shoplens.sources.tables import read_table

DAY_MS = 86_400_000


def credited_purchases(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases per user and second (``user_id, t, n``) with the ``credited`` channel, null without one.

    The channel is that of the user's latest promotion event at or before the
    purchase, uninstalls aside; of several in one millisecond, the first by name.
    """
    bought = actions.where((F.col("behavior") == "buy") & F.col("epoch_s").isNotNull())
    bought = bought.groupBy("user_id", (F.col("epoch_s") * 1000).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    touches = events.where(F.col("channel").isNotNull() & ~F.col("behavior").eqNullSafe("UNINSTALL"))
    touches = touches.groupBy("user_id", F.col("epoch_ms").alias("t")).agg(F.min("channel").alias("channel"))
    # A touch comes before a purchase of the same time.
    both = touches.withColumn("is_purchase", F.lit(0)).unionByName(
        bought.withColumn("is_purchase", F.lit(1)), allowMissingColumns=True)
    carried = carry_forward(both, ["user_id"], "t", "is_purchase", F.col("channel"), "credited", block=DAY_MS)
    return carried.where("is_purchase = 1").select("user_id", "t", "n", "credited")


def purchases_by_channel(actions: DataFrame, events: DataFrame) -> DataFrame:
    """(day, channel, purchases, buyers) per UTC day; purchases that no channel reached have a null one."""
    credited = credited_purchases(actions, events)
    per_buyer = credited.groupBy(F.to_date(F.timestamp_millis("t")).alias("day"), F.col("credited").alias("channel"),
                                 "user_id").agg(F.sum("n").alias("n"))
    return per_buyer.groupBy("day", "channel").agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("buyers"))


def purchases_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases and buyers by the promotion channel that last reached the buyer."""
    return purchases_by_channel(read_table(spark, data_dir, "user_behavior"),
                                read_table(spark, data_dir, "marketing_events"))


PURCHASES_BY_CHANNEL_DUCKDB = """
WITH b AS (SELECT user_id, epoch_s * 1000 AS t FROM user_behavior WHERE behavior = 'buy' AND epoch_s IS NOT NULL),
m AS (SELECT user_id, epoch_ms AS t, min(channel) AS channel FROM marketing_events
      WHERE channel IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY 1, 2)
SELECT CAST(make_timestamp(b.t * 1000) AS DATE) AS day, m.channel, count(*) AS purchases,
       count(DISTINCT b.user_id) AS buyers
FROM b ASOF LEFT JOIN m ON b.user_id = m.user_id AND b.t >= m.t GROUP BY 1, 2
"""
