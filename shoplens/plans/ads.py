"""Ad statistics: a daily click cap per user and ad, blacklist warnings, province counts.

Days are calendar days at UTC+8 (they start at 16:00 UTC).  Per (user, ad,
day), clicks in (time, seq) order are accepted up to the cap; the first click
over it raises one blacklist warning, and it and all later clicks of that
group are dropped.  The user's other ads and days are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import epoch_day_at_offset
from shoplens.operators.caps import cap_summary, capped, first_over_cap
from shoplens.operators.windows import hopping_counts
from shoplens.sources.tables import read_table

CLICK_LIMIT = 100
DAY_OFFSET_HOURS = 8
GROUP = ["user_id", "ad_id", "day"]


def with_day(clicks: DataFrame, offset_hours: int = DAY_OFFSET_HOURS) -> DataFrame:
    return (clicks.withColumn("day", epoch_day_at_offset(F.col("epoch_s"), offset_hours))
            .withColumn("ts", F.timestamp_seconds("epoch_s")))


def _order():
    return [F.col("epoch_s"), F.col("seq")]


def accepted_clicks(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Clicks within the daily cap, with their own fields plus ``ts`` and ``day``."""
    return capped(with_day(clicks), GROUP, _order(), limit)


def blacklist_warnings(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """One warning per (user, ad, day) over the cap, at its first dropped click."""
    over = first_over_cap(with_day(clicks), GROUP, _order(), limit)
    return over.select("user_id", "ad_id", "day", F.col("seq").alias("warning_seq"),
                       F.col("ts").alias("warning_ts"), F.lit(f"click over {limit} times").alias("message"))


def ad_click_cap(clicks: DataFrame, limit: int = CLICK_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(accepted clicks, blacklist warnings) of the daily cap."""
    accepted = accepted_clicks(clicks, limit).select("seq", "user_id", "ad_id", "province", "city", "ts", "day")
    return accepted, blacklist_warnings(clicks, limit)


def ad_click_cap_summary(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Per (user, ad, day): clicks, accepted, dropped, first and last click time."""
    summary = cap_summary(with_day(clicks), GROUP, "ts", limit)
    return summary.select(*GROUP, "clicks", "accepted", "dropped", "first_ts", "last_ts")


def ad_clicks_by_province(clicks: DataFrame, limit: int = CLICK_LIMIT, size: int = 3600,
                          slide: int = 300) -> DataFrame:
    """Accepted clicks per province (as written, NULL its own group) per sliding hour."""
    accepted = accepted_clicks(clicks, limit)
    counts = hopping_counts(accepted, ["province"], "epoch_s", size, slide, out_count="click_count")
    return counts.select(F.timestamp_seconds("end").alias("window_end"), "province", "click_count")


def ad_click_cap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks accepted under the daily cap of 100 per user, ad and UTC+8 day."""
    return ad_click_cap(read_table(spark, data_dir, "ad_click_log"))[0]


def ad_blacklist_warnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist warnings: one per user, ad and day with more than 100 clicks."""
    return blacklist_warnings(read_table(spark, data_dir, "ad_click_log"))


def ad_click_cap_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, accepted and dropped per user, ad and UTC+8 day."""
    return ad_click_cap_summary(read_table(spark, data_dir, "ad_click_log"))


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks per province per hour sliding every five minutes."""
    return ad_clicks_by_province(read_table(spark, data_dir, "ad_click_log"))


_RANKED_DUCKDB = """
WITH c AS (
  SELECT *, CAST(floor((epoch_s + 28800) / 86400) AS BIGINT) AS dn FROM ad_click_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, dn ORDER BY epoch_s, seq) AS rk FROM c)
"""

AD_CLICK_CAP_DUCKDB = _RANKED_DUCKDB + """
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts,
       CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day
FROM r WHERE rk <= 100
"""

AD_BLACKLIST_WARNINGS_DUCKDB = _RANKED_DUCKDB + """
SELECT user_id, ad_id, CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day, seq AS warning_seq,
       make_timestamp(epoch_s * 1000000) AS warning_ts, 'click over 100 times' AS message
FROM r WHERE rk = 101
"""

AD_CLICK_CAP_SUMMARY_DUCKDB = """
SELECT user_id, ad_id, CAST(DATE '1970-01-01' + CAST(floor((epoch_s + 28800) / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS clicks, least(count(*), 100) AS accepted, count(*) - least(count(*), 100) AS dropped,
       make_timestamp(min(epoch_s) * 1000000) AS first_ts, make_timestamp(max(epoch_s) * 1000000) AS last_ts
FROM ad_click_log GROUP BY 1, 2, 3
"""

AD_CLICKS_BY_PROVINCE_DUCKDB = _RANKED_DUCKDB + """,
e AS (SELECT province, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS we FROM r, range(1, 13) x(k) WHERE rk <= 100)
SELECT make_timestamp(we * 1000000) AS window_end, province, count(*) AS click_count FROM e GROUP BY we, province
"""
