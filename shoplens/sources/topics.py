"""Message-topic helpers: encode rows as comma lines and publish or subscribe.

The Kafka connector is optional.  Without it, ``publish_lines`` writes the
same values as a text table, so a pipeline can be run and checked offline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def comma_line(*cols: str) -> Column:
    """Join columns with ',': plain decimal numbers, text as stored, NULL as empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def user_behavior_lines(actions: DataFrame) -> DataFrame:
    """One ``value`` per action row: user_id,item_id,category_id,behavior,epoch_s."""
    return actions.select(
        comma_line("user_id", "item_id", "category_id", "behavior", "epoch_s").alias("value")
    )


def kafka_available(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def publish_lines(lines: DataFrame, topic: str, bootstrap_servers: str | None = None,
                  fallback_path: str | None = None) -> None:
    """Write every ``value`` as one keyless message of ``topic``.

    Each task sends its own partition, so publishing scales with the table.
    With no broker configured (or no connector), the values go to a text table
    at ``fallback_path`` instead.
    """
    spark = lines.sparkSession
    if bootstrap_servers and kafka_available(spark):
        (lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic)
         .save())
        return
    if fallback_path is None:
        raise RuntimeError("no Kafka connector or brokers; pass fallback_path to write a text table")
    lines.select("value").write.mode("overwrite").text(fallback_path)


def subscribe(spark: SparkSession, topic: str, bootstrap_servers: str,
              starting_offsets: str = "earliest") -> DataFrame:
    """Stream a topic as (msg_partition, msg_offset, broker_ts, value) rows."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )
