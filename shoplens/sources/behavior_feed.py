"""Parse broker messages of user actions.

A message value is ``user_id,item_id,category_id,behavior,epoch_s``.  It is
readable when it has at least five comma fields (later ones are ignored), the
three ids and the time are plain decimal integers that fit their types (user
and item ids and the time 64-bit, the category 32-bit), and the time is a
valid instant in years 1 to 9999.  Anything else is flagged, never dropped, so
the output has one row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strict_int, strict_long
from shoplens.functions.time import seconds_to_ts, valid_epoch_seconds

PARSED_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def parse_feed(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid`` and the parsed fields (NULL when not valid) to every message."""
    parts = F.split(F.col(value_col), ",")
    n = F.size(parts)
    user_id = strict_long(F.get(parts, 0))
    item_id = strict_long(F.get(parts, 1))
    category_id = strict_int(F.get(parts, 2))
    behavior = F.get(parts, 3)
    epoch_s = strict_long(F.get(parts, 4))
    valid = (
        (n >= 5)
        & user_id.isNotNull()
        & item_id.isNotNull()
        & category_id.isNotNull()
        & epoch_s.isNotNull()
        & valid_epoch_seconds(epoch_s)
    )
    valid = F.coalesce(valid, F.lit(False))
    staged = feed.withColumn("valid", valid)
    keep = F.col("valid")
    return staged.select(
        *[c for c in feed.columns],
        F.col("valid"),
        F.when(keep, user_id).alias("user_id"),
        F.when(keep, item_id).alias("item_id"),
        F.when(keep, category_id).alias("category_id"),
        F.when(keep, behavior).alias("behavior"),
        F.when(keep, seconds_to_ts(F.when(keep, epoch_s))).alias("ts"),
        F.when(keep, epoch_s).alias("epoch_s"),
    )


def parse_behavior_feed(feed: DataFrame) -> DataFrame:
    """One row per message: partition, offset, ``valid`` and the typed fields."""
    parsed = parse_feed(feed)
    return parsed.select("msg_partition", "msg_offset", "valid", *PARSED_COLUMNS)


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined messages with partition, offset and raw value)."""
    parsed = parse_feed(feed)
    typed = parsed.where("valid").drop("valid", "value")
    rejected = parsed.where(~F.col("valid")).select("msg_partition", "msg_offset", "broker_ts", "value")
    return typed, rejected
