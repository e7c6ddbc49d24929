"""Sessions: a key's events split wherever it pauses for longer than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sequences import DEFAULT_BLOCK_SECONDS, with_context


def session_starts(df: DataFrame, keys: list[str], t_col: str, gap: int, out_col: str = "session_start",
                   block: int = DEFAULT_BLOCK_SECONDS, tasks: int | None = None) -> DataFrame:
    """Add ``out_col``: the time at which the row's session began.

    A session begins at a row more than ``gap`` after the key's row before; rows
    of one time share a session.  Keys must not be null.  Rows are sorted per
    (key, time block), each block seeing the last ``gap`` of the one before, and a
    session that began in an earlier block is looked up in a summary of one row
    per block, so a busy key spreads over many tasks: ``tasks``, or as many as the session's shuffles have.
    """
    by_time = Window.partitionBy(*keys, "_blk").orderBy(t_col)
    pause = F.col(t_col) - F.lag(t_col).over(by_time)
    staged = with_context(df, t_col, block, lookback=gap)
    staged = staged.repartition(tasks, *keys, "_blk") if tasks else staged
    staged = staged.withColumn("_begin", F.when(F.coalesce(pause > gap, F.lit(True)), F.col(t_col)))
    own = staged.where(~F.col("_ctx")).withColumn("_in", F.max("_begin").over(by_time))
    blocks = own.groupBy(*keys, "_blk").agg(F.max("_begin").alias("_last"))
    blocks = blocks.repartition(tasks, *keys) if tasks else blocks
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, "_blk", F.max("_last").over(earlier).alias("_before"))
    joined = own.join(before, [*keys, "_blk"])
    return joined.withColumn(out_col, F.coalesce("_in", "_before")).drop("_blk", "_ctx", "_begin", "_in", "_before")
