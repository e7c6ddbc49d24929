"""Login-failure alerts: quick pairs, anchored bursts and strict runs of failures.

All patterns look at one key's attempts in (time, seq) order, without
filtering first, so a success between two failures breaks a pattern.  Only
the exact state 'fail' is a failure; 'FAIL' or 'fail ' are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sequences import anchored_bursts, strict_runs
from shoplens.sources.tables import read_table


def _is_fail():
    return F.col("state") == "fail"


def login_fail_pairs(logins: DataFrame, within: int = 2) -> DataFrame:
    """A failure directly after another failure of the user at most ``within`` s earlier."""
    runs = strict_runs(logins.where(F.col("epoch_s").isNotNull()), ["user_id"], "epoch_s", "seq",
                       [_is_fail(), _is_fail()], within, inclusive=True)
    return runs.select(
        "user_id", "first_seq", "last_seq",
        F.timestamp_seconds("first_t").alias("first_fail_ts"),
        F.timestamp_seconds("last_t").alias("last_fail_ts"),
        F.lit(f"login fail in {within} seconds").alias("message"),
    )


def consecutive_failures(logins: DataFrame, keys: list[str], times: int = 3, within: int = 5,
                         carry: list[str] | None = None) -> DataFrame:
    """``times`` adjacent failures of a key spanning less than ``within`` seconds."""
    runs = strict_runs(logins.where(F.col("epoch_s").isNotNull()), keys, "epoch_s", "seq",
                       [_is_fail()] * times, within, inclusive=False, carry=carry)
    return runs.select(
        *keys, "first_seq", "last_seq",
        F.timestamp_seconds("first_t").alias("first_fail_ts"),
        F.timestamp_seconds("last_t").alias("last_fail_ts"),
        *(carry or []),
        F.lit(times).cast("int").alias("fail_count"),
    )


def login_fail_consecutive(logins: DataFrame, times: int = 3, within: int = 5) -> DataFrame:
    """Per user: ``times`` consecutive failures spanning less than ``within`` s (overlapping)."""
    return consecutive_failures(logins, ["user_id"], times, within)


def login_fail_strict_sequence(logins: DataFrame, within: int = 3) -> DataFrame:
    """Per user: steps fail, fail, fail strictly adjacent, within ``within`` s."""
    return consecutive_failures(logins, ["user_id"], 3, within)


def login_fail_consecutive_by_ip(logins: DataFrame, times: int = 3, within: int = 5) -> DataFrame:
    """Per address, across accounts: consecutive failures, with the number of accounts hit."""
    found = consecutive_failures(logins.where(F.col("ip").isNotNull()), ["ip"], times, within, carry=["user_id"])
    return found.select("ip", "first_seq", "last_seq", "first_fail_ts", "last_fail_ts",
                        F.size(F.array_distinct("user_id")).cast("int").alias("users"), "fail_count")


def login_fail_bursts(logins: DataFrame, within: int = 2, min_fails: int = 2) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``within`` s of the burst's first one."""
    bursts = anchored_bursts(logins.where(F.col("epoch_s").isNotNull()), ["user_id"], "epoch_s", "seq",
                             _is_fail(), within, min_fails)
    return bursts.select(
        "user_id", "first_seq", "last_seq",
        F.timestamp_seconds("first_t").alias("first_fail_ts"),
        F.timestamp_seconds("last_t").alias("last_fail_ts"),
        F.col("hits").cast("int").alias("fail_count"),
        F.format_string(f"login fail in {within}s for %d times", F.col("hits")).alias("message"),
    )


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for two failures of a user at most 2 s apart."""
    return login_fail_pairs(read_table(spark, data_dir, "login_log"))


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for bursts of failures inside 2 s of their first failure."""
    return login_fail_bursts(read_table(spark, data_dir, "login_log"))


def login_fail_consecutive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for three consecutive failures within 5 s."""
    return login_fail_consecutive(read_table(spark, data_dir, "login_log"))


def login_fail_strict_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for fail, fail, fail as strictly adjacent steps within 3 s."""
    return login_fail_strict_sequence(read_table(spark, data_dir, "login_log"))


def login_fail_consecutive_by_ip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for three consecutive failures from one address within 5 s."""
    return login_fail_consecutive_by_ip(read_table(spark, data_dir, "login_log"))


_ORDERED_DUCKDB = """
WITH o AS (
  SELECT *, state = 'fail' AS f,
         lag(state = 'fail', 1) OVER w AS f1, lag(state = 'fail', 2) OVER w AS f2,
         lag(epoch_s, 1) OVER w AS t1, lag(epoch_s, 2) OVER w AS t2,
         lag(seq, 1) OVER w AS s1, lag(seq, 2) OVER w AS s2
  FROM login_log WINDOW w AS (PARTITION BY {key} ORDER BY epoch_s, seq))
"""

LOGIN_FAIL_PAIRS_DUCKDB = _ORDERED_DUCKDB.format(key="user_id") + """
SELECT user_id, s1 AS first_seq, seq AS last_seq, make_timestamp(t1 * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 'login fail in 2 seconds' AS message
FROM o WHERE f AND f1 AND epoch_s - t1 <= 2
"""

LOGIN_FAIL_CONSECUTIVE_DUCKDB = _ORDERED_DUCKDB.format(key="user_id") + """
SELECT user_id, s2 AS first_seq, seq AS last_seq, make_timestamp(t2 * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 3 AS fail_count
FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5
"""

LOGIN_FAIL_STRICT_SEQUENCE_DUCKDB = _ORDERED_DUCKDB.format(key="user_id") + """
SELECT user_id, s2 AS first_seq, seq AS last_seq, make_timestamp(t2 * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 3 AS fail_count
FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 3
"""

LOGIN_FAIL_CONSECUTIVE_BY_IP_DUCKDB = """
WITH o AS (
  SELECT *, state = 'fail' AS f,
         lag(state = 'fail', 1) OVER w AS f1, lag(state = 'fail', 2) OVER w AS f2,
         lag(epoch_s, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2,
         lag(user_id, 1) OVER w AS u1, lag(user_id, 2) OVER w AS u2
  FROM login_log WHERE ip IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, seq))
SELECT ip, s2 AS first_seq, seq AS last_seq, make_timestamp(t2 * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       CAST(len(list_distinct([user_id, u1, u2])) AS INTEGER) AS users, 3 AS fail_count
FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5
"""

# Bursts as a recursive walk over each user's attempts, one state per row.
LOGIN_FAIL_BURSTS_DUCKDB = """
WITH RECURSIVE o AS (
  SELECT user_id, seq, epoch_s AS t, state = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS i
  FROM login_log WHERE epoch_s IS NOT NULL),
walk(user_id, i, open, ft, fs, lt, ls, n, emit, eft, efs, elt, els, en) AS (
  SELECT user_id, 0::BIGINT, false, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 0, false,
         NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 0
  FROM (SELECT DISTINCT user_id FROM o)
  UNION ALL
  SELECT w.user_id, o.i,
    CASE WHEN w.open AND o.t <= w.ft + 2 THEN o.f ELSE o.f END,
    CASE WHEN w.open AND o.t <= w.ft + 2 THEN (CASE WHEN o.f THEN w.ft END) WHEN o.f THEN o.t END,
    CASE WHEN w.open AND o.t <= w.ft + 2 THEN (CASE WHEN o.f THEN w.fs END) WHEN o.f THEN o.seq END,
    CASE WHEN w.open AND o.t <= w.ft + 2 THEN (CASE WHEN o.f THEN o.t END) WHEN o.f THEN o.t END,
    CASE WHEN w.open AND o.t <= w.ft + 2 THEN (CASE WHEN o.f THEN o.seq END) WHEN o.f THEN o.seq END,
    CASE WHEN w.open AND o.t <= w.ft + 2 THEN (CASE WHEN o.f THEN w.n + 1 ELSE 0 END) WHEN o.f THEN 1 ELSE 0 END,
    w.open AND o.t > w.ft + 2 AND w.n >= 2,
    w.ft, w.fs, w.lt, w.ls, w.n
  FROM walk w JOIN o ON o.user_id = w.user_id AND o.i = w.i + 1),
ends AS (
  SELECT w.* FROM walk w JOIN (SELECT user_id, max(i) AS m FROM o GROUP BY 1) x
    ON w.user_id = x.user_id AND w.i = x.m)
SELECT user_id, efs AS first_seq, els AS last_seq, make_timestamp(eft * 1000000) AS first_fail_ts,
       make_timestamp(elt * 1000000) AS last_fail_ts, CAST(en AS INTEGER) AS fail_count,
       'login fail in 2s for ' || en || ' times' AS message
FROM walk WHERE emit
UNION ALL
SELECT user_id, fs, ls, make_timestamp(ft * 1000000), make_timestamp(lt * 1000000), CAST(n AS INTEGER),
       'login fail in 2s for ' || n || ' times'
FROM ends WHERE open AND n >= 2
"""
