"""App marketing funnel counts per one-hour window sliding every five seconds.

Every event except an exact 'UNINSTALL' counts (so dirty spellings such as
'UNINSTALL ' and 'click' do count).  Each event lies in 720 windows, so the
counts use the sweep plan of ``hopping_counts``: constant work per event and
one output row per (window, group) that has events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.windows import hopping_counts
from shoplens.sources.tables import read_table

HOUR_MS = 3_600_000
FIVE_SECONDS_MS = 5_000


def promotion_events(events: DataFrame) -> DataFrame:
    return events.where(~F.col("behavior").eqNullSafe("UNINSTALL") & F.col("epoch_ms").isNotNull())


def marketing_by_channel(events: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """(window_end, channel, behavior, event_count); NULL channel is its own group."""
    counts = hopping_counts(promotion_events(events), ["channel", "behavior"], "epoch_ms", size_ms, slide_ms,
                            out_count="event_count")
    return counts.select(F.timestamp_millis("end").alias("window_end"), "channel", "behavior", "event_count")


def marketing_total(events: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = FIVE_SECONDS_MS,
                    label: str = "total") -> DataFrame:
    """(window_end, 'total', 'total', event_count) over all channels."""
    counts = hopping_counts(promotion_events(events), [], "epoch_ms", size_ms, slide_ms, out_count="event_count")
    return counts.select(F.timestamp_millis("end").alias("window_end"), F.lit(label).alias("channel"),
                         F.lit(label).alias("behavior"), "event_count")


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per channel and behavior per sliding hour."""
    return marketing_by_channel(read_table(spark, data_dir, "marketing_events"))


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All marketing events except uninstalls per sliding hour."""
    return marketing_total(read_table(spark, data_dir, "marketing_events"))


MARKETING_BY_CHANNEL_DUCKDB = """
WITH ev AS (SELECT channel, behavior, epoch_ms FROM marketing_events
            WHERE behavior IS DISTINCT FROM 'UNINSTALL' AND epoch_ms IS NOT NULL),
ends AS (SELECT channel, behavior, (CAST(floor(epoch_ms / 5000) AS BIGINT) + k) * 5000 AS e FROM ev, range(1, 721) r(k))
SELECT make_timestamp(e * 1000) AS window_end, channel, behavior, count(*) AS event_count
FROM ends GROUP BY e, channel, behavior
"""

MARKETING_TOTAL_DUCKDB = """
WITH ev AS (SELECT epoch_ms FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL' AND epoch_ms IS NOT NULL),
ends AS (SELECT (CAST(floor(epoch_ms / 5000) AS BIGINT) + k) * 5000 AS e FROM ev, range(1, 721) r(k))
SELECT make_timestamp(e * 1000) AS window_end, 'total' AS channel, 'total' AS behavior, count(*) AS event_count
FROM ends GROUP BY e
"""
