"""Ingest jobs: parse raw messages and log lines, and publish the action log as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.common import write_table
from shoplens.sources.access_log import parse_access_log, split_access_log
from shoplens.sources.behavior_feed import parse_behavior_feed, split_feed
from shoplens.sources.tables import read_table
from shoplens.sources.topics import publish_lines, user_behavior_lines


def parse_behavior_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker message with ``valid`` and the typed action fields."""
    return parse_behavior_feed(read_table(spark, data_dir, "behavior_feed"))


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per access-log line with ``valid`` and the parsed request fields."""
    return parse_access_log(read_table(spark, data_dir, "access_log"))


def publish_user_behavior_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log as comma-separated message values, one per row."""
    return user_behavior_lines(read_table(spark, data_dir, "user_behavior"))


def ingest_behavior_feed(spark: SparkSession, data_dir: str, typed_path: str, quarantine_path: str) -> None:
    """Write readable messages to a typed table and the rest to a quarantine table."""
    typed, rejected = split_feed(read_table(spark, data_dir, "behavior_feed"))
    write_table(typed, typed_path)
    write_table(rejected, quarantine_path)


def ingest_access_log(spark: SparkSession, data_dir: str, typed_path: str, quarantine_path: str) -> None:
    """Write readable requests to a typed table and unreadable lines to a quarantine table."""
    typed, rejected = split_access_log(read_table(spark, data_dir, "access_log"))
    write_table(typed, typed_path)
    write_table(rejected, quarantine_path)


def publish_user_behavior(spark: SparkSession, data_dir: str, topic: str,
                          bootstrap_servers: str | None = None, fallback_path: str | None = None) -> None:
    """Send every action row to ``topic`` as one keyless comma-separated message."""
    publish_lines(user_behavior_lines(read_table(spark, data_dir, "user_behavior")), topic,
                  bootstrap_servers, fallback_path)


PUBLISH_USER_BEHAVIOR_LINES_DUCKDB = """
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 coalesce(CAST(epoch_s AS VARCHAR), '')) AS value
FROM user_behavior
"""

PARSE_BEHAVIOR_FEED_DUCKDB = r"""
WITH f AS (SELECT *, string_split(value, ',') AS p FROM behavior_feed),
g AS (SELECT *, coalesce(len(p) >= 5
        AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
        AND regexp_full_match(p[3], '[+-]?[0-9]+') AND regexp_full_match(p[5], '[+-]?[0-9]+')
        AND try_cast(p[1] AS BIGINT) IS NOT NULL AND try_cast(p[2] AS BIGINT) IS NOT NULL
        AND try_cast(p[3] AS INTEGER) IS NOT NULL AND try_cast(p[5] AS BIGINT) IS NOT NULL
        AND try_cast(p[5] AS BIGINT) BETWEEN -62135596800 AND 253402300799, false) AS valid
      FROM f)
SELECT msg_partition, msg_offset, valid,
       CASE WHEN valid THEN CAST(p[1] AS BIGINT) END AS user_id,
       CASE WHEN valid THEN CAST(p[2] AS BIGINT) END AS item_id,
       CASE WHEN valid THEN CAST(p[3] AS INTEGER) END AS category_id,
       CASE WHEN valid THEN p[4] END AS behavior,
       CASE WHEN valid THEN make_timestamp(CAST(p[5] AS BIGINT) * 1000000) END AS ts
FROM g
"""

PARSE_ACCESS_LOG_DUCKDB = r"""
WITH p AS (SELECT seq, string_split(line, ' ') AS f FROM access_log),
q AS (SELECT seq, f, CASE WHEN len(f) >= 7 AND regexp_full_match(f[4], '\d\d/\d\d/\d\d\d\d:\d\d:\d\d:\d\d')
                          THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM p)
SELECT seq, ts IS NOT NULL AS valid,
       CASE WHEN ts IS NOT NULL THEN f[1] END AS ip, CASE WHEN ts IS NOT NULL THEN f[2] END AS user_id, ts,
       CASE WHEN ts IS NOT NULL THEN f[6] END AS method, CASE WHEN ts IS NOT NULL THEN f[7] END AS url
FROM q
"""
