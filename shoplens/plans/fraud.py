"""Accounts to review: one list of the suspects that the click cap and the login alerts find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.ads import AD_BLACKLIST_WARNINGS_DUCKDB, blacklist_warnings
from shoplens.plans.logins import LOGIN_FAIL_PAIRS_DUCKDB, login_fail_pairs
from shoplens.sources.tables import read_table


def accounts_to_review(clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """Per user with any: ad warnings, login-failure alerts, and the first and last time of both."""
    warned = blacklist_warnings(clicks).select("user_id", F.lit(1).alias("ad"), F.col("warning_ts").alias("ts"))
    failed = login_fail_pairs(logins).select("user_id", F.lit(0).alias("ad"), F.col("last_fail_ts").alias("ts"))
    return warned.unionByName(failed).groupBy("user_id").agg(
        F.sum("ad").cast("long").alias("ad_warnings"),
        F.sum(1 - F.col("ad")).cast("long").alias("login_alerts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def accounts_to_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts over the daily click cap or with quick repeated login failures."""
    return accounts_to_review(read_table(spark, data_dir, "ad_click_log"), read_table(spark, data_dir, "login_log"))


ACCOUNTS_TO_REVIEW_DUCKDB = f"""
SELECT user_id, CAST(sum(ad) AS BIGINT) AS ad_warnings, CAST(sum(1 - ad) AS BIGINT) AS login_alerts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT user_id, 1 AS ad, warning_ts AS ts FROM ({AD_BLACKLIST_WARNINGS_DUCKDB})
      UNION ALL SELECT user_id, 0, last_fail_ts FROM ({LOGIN_FAIL_PAIRS_DUCKDB}))
GROUP BY user_id
"""
