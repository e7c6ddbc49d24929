"""Event-time watermarks taken in arrival order.

A streaming source that stamps watermarks per record defines, for every row,
the watermark it meets: the largest event time of the rows that arrived
before it, minus an allowed delay.  Whether a row is late, and which of its
windows are already closed, follows from that value.

``arrival_watermark`` computes it for a whole log in batch, without one global
sort: rows are cut into ranges of the arrival key, each range takes its own
running maximum, and a prefix maximum over the range maxima joins them.  Ranges
have a fixed width, so one of a sequence number never holds more rows than that,
and one of a time holds what arrives in a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an arrival range: sequence numbers, or microseconds.
RANGE_NUMBERS = 1 << 16
RANGE_MICROS = 1_000_000
# Neighbouring ranges whose maxima are joined in one task.
BLOCK_RANGES = 1 << 12


def _arrival_number(col: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(col.cast("timestamp"))
    return col.cast("long")


def arrival_ranges(df: DataFrame, key_col: str, width: int, out_col: str) -> DataFrame:
    """Add ``out_col``: the number of the ``width``-wide range that the numeric ``key_col`` lies in."""
    return df.withColumn(out_col, F.floor(F.col(key_col) / F.lit(width)))


def _earlier_max(range_max: DataFrame) -> DataFrame:
    """The largest ``_rmax`` of all earlier ranges, per ``_arange``.

    In two levels: within blocks of ranges, then over one row per block.
    """
    blocks = range_max.withColumn("_ablock", F.floor(F.col("_arange") / F.lit(BLOCK_RANGES)))
    in_block = Window.partitionBy("_ablock").orderBy("_arange").rowsBetween(Window.unboundedPreceding, -1)
    over_blocks = Window.orderBy("_ablock").rowsBetween(Window.unboundedPreceding, -1)
    block_max = blocks.groupBy("_ablock").agg(F.max("_rmax").alias("_bmax"))
    before = block_max.select("_ablock", F.max("_bmax").over(over_blocks).alias("_blocks_max"))
    joined = blocks.withColumn("_block_max", F.max("_rmax").over(in_block)).join(before, "_ablock")
    return joined.select("_arange", F.greatest("_block_max", "_blocks_max").alias("_prev_max"))


def arrival_watermark(df: DataFrame, order_cols: list[str], event_col: str,
                      delay: int = 0, counts: Column | None = None,
                      out_col: str = "watermark", width: int | None = None) -> DataFrame:
    """Add ``out_col``: max of ``event_col`` over earlier rows, minus ``delay``.

    ``order_cols`` give the arrival order (the first one must not decrease with
    arrival, e.g. a sequence number or broker time).  ``event_col`` is a
    numeric event time (NULL rows do not advance the watermark); ``counts``
    optionally limits which rows advance it (e.g. only readable messages).
    ``width`` is that of an arrival range, by default set by the key's type.
    The result is NULL for rows before the first counted event.
    """
    key_type = dict(df.dtypes)[order_cols[0]]
    width = width or (RANGE_MICROS if key_type.startswith("timestamp") else RANGE_NUMBERS)
    ev = F.col(event_col)
    if counts is not None:
        ev = F.when(counts, ev)
    staged = df.withColumn("_akey", _arrival_number(F.col(order_cols[0]), key_type)).withColumn("_aev", ev)
    staged = arrival_ranges(staged, "_akey", width, "_arange")

    within = Window.partitionBy("_arange").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    ranged = staged.withColumn("_in_max", F.max("_aev").over(within))
    carried = _earlier_max(staged.groupBy("_arange").agg(F.max("_aev").alias("_rmax")))
    joined = ranged.join(carried, "_arange", "left")
    top = F.greatest(F.col("_in_max"), F.col("_prev_max"))
    return joined.withColumn(out_col, top - F.lit(delay)).drop("_akey", "_aev", "_arange", "_in_max", "_prev_max")


def keep_on_time(df: DataFrame, event_col: str, watermark_col: str = "watermark") -> DataFrame:
    """Rows not behind their watermark (rows exactly on it are kept)."""
    return df.where(F.col(watermark_col).isNull() | (F.col(event_col) >= F.col(watermark_col)))


def late_rows(df: DataFrame, event_col: str, watermark_col: str = "watermark") -> DataFrame:
    """Rows strictly behind their watermark."""
    return df.where(F.col(event_col) < F.col(watermark_col))
