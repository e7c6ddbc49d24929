"""Followed-by matching: each start event takes the first later target of its key.

Only a target within ``within`` of the start can change the outcome (a later
one, or none, means a timeout), so the key's events are cut into time blocks
and each block also sees the next block's events up to ``within`` past its
end.  The first later target is the nearest non-NULL target looking forward,
found with ``last(..., ignorenulls)`` over a descending running frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sequences import DEFAULT_BLOCK_SECONDS, with_context


def next_target(df: DataFrame, keys: list[str], t_col: str, seq_col: str,
                is_start: Column, is_target: Column, within: int,
                block: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """For every start row: its columns plus ``next_t`` and ``next_seq``.

    ``next_*`` describe the first target after the start in (t, seq) order.
    It is always found when it lies less than ``within`` after the start; a
    start whose first later target is farther away may get NULL, which callers
    treat the same as a target beyond the limit.
    """
    block = max(block, within)
    staged = df.withColumn("_start", F.coalesce(is_start, F.lit(False))) \
               .withColumn("_target", F.coalesce(is_target, F.lit(False)))
    staged = with_context(staged, t_col, block, lookahead=within)
    ahead = (Window.partitionBy(*keys, "_blk")
             .orderBy(F.col(t_col).desc(), F.col(seq_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    found = F.last(F.when(F.col("_target"), F.struct(F.col(t_col).alias("t"), F.col(seq_col).alias("s"))),
                   ignorenulls=True).over(ahead)
    marked = staged.withColumn("_next", found)
    return (marked.where(F.col("_start") & ~F.col("_ctx"))
            .withColumn("next_t", F.col("_next.t"))
            .withColumn("next_seq", F.col("_next.s"))
            .drop("_start", "_target", "_blk", "_ctx", "_next"))
