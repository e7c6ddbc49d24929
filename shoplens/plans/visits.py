"""Visits to the shop: each user's actions grouped into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sessions import session_starts
from shoplens.operators.windows import tasks_for
from shoplens.sources.tables import read_table

PAUSE = 1800
#: An action is sorted and grouped with all its columns, so it weighs as much as this many window counts.
WEIGHT = 8


def user_sessions(actions: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per session, which ends when the user pauses for more than ``pause`` seconds.

    Every action with a time counts, repeated rows too.
    """
    timed = actions.where(F.col("epoch_s").isNotNull()).select("user_id", "item_id", "behavior", "epoch_s")
    tasks = tasks_for(actions, WEIGHT)
    started = session_starts(timed, ["user_id"], "epoch_s", pause, "_start", tasks=tasks)
    # Per item first, so that a session without end is counted by many tasks.
    per_item = started.repartition(tasks, "user_id", "_start", "item_id").groupBy("user_id", "_start", "item_id").agg(
        F.max("epoch_s").alias("_end"),
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("views"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("purchases"),
    )
    visits = per_item.repartition(tasks, "user_id", "_start").groupBy("user_id", "_start").agg(
        F.max("_end").alias("_end"), *(F.sum(c).alias(c) for c in ("actions", "views", "purchases")),
        F.count("item_id").alias("items"))
    return visits.select("user_id", F.timestamp_seconds("_start").alias("session_start"),
                         F.timestamp_seconds("_end").alias("session_end"), "actions", "views", "purchases", "items")


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of all users, split at pauses of over 30 minutes."""
    return user_sessions(read_table(spark, data_dir, "user_behavior"))


USER_SESSIONS_DUCKDB = """
WITH o AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) <= 1800 THEN 0 ELSE 1 END AS b
  FROM user_behavior WHERE epoch_s IS NOT NULL),
s AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY epoch_s) AS n FROM o)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, n
"""
