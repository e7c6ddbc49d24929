"""Top-n rows per group.

``row_number() <= n`` over a window is planned by Spark as a partial group
limit before the shuffle and a final one after it, so each group ships at
most n rows per input partition no matter how many keys it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group; ranks are consecutive and ties broken by ``order``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)
