"""Per-key rate caps: keep the first ``limit`` events of each group, flag the rest.

The rank of an event inside its group comes from ``row_number``; filters
``rank <= limit`` and ``rank = limit + 1`` are both planned with a partial group
limit before the shuffle, so a click farm's huge group ships at most
``limit + 1`` rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def capped(df: DataFrame, group_cols: list[str], order: list[Column], limit: int) -> DataFrame:
    """Events ranked 1..limit in their group (the accepted ones)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")


def first_over_cap(df: DataFrame, group_cols: list[str], order: list[Column], limit: int) -> DataFrame:
    """The event ranked ``limit + 1`` in each group that exceeds the cap."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == limit + 1).drop("_rank")


def cap_summary(df: DataFrame, group_cols: list[str], t_col: str, limit: int) -> DataFrame:
    """Per group: clicks, accepted, dropped, first and last time (plain aggregation)."""
    return (df.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("clicks"), F.min(t_col).alias("first_ts"), F.max(t_col).alias("last_ts"))
            .withColumn("accepted", F.least(F.col("clicks"), F.lit(limit).cast("long")))
            .withColumn("dropped", F.col("clicks") - F.col("accepted")))
