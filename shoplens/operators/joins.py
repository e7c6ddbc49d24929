"""Joins with a time condition: band joins and one-to-one reconciliation.

Every join keeps the equality on the business key, so Spark plans a hash or
sort-merge join on it and evaluates the time band as a residual predicate;
nothing becomes a cartesian product.  Band joins also split each key by time
bucket, which spreads a busy key over many tasks: each right row lives in one
bucket and each left row is copied into the (at most two) buckets its band
touches, so every pair is found exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, key: str, left_t: str, right_t: str,
              lower: int, upper: int, bucket: int = 60) -> DataFrame:
    """All (left, right) pairs with equal ``key`` and right_t - left_t in [lower, upper].

    Times are integer epoch seconds.  The output holds every column of both
    sides except the helper bucket; ``key`` appears once.
    """
    if upper - lower > bucket:
        bucket = upper - lower
    lb = left.withColumn("_bk", F.explode(F.sequence(
        F.floor((F.col(left_t) + lower) / bucket), F.floor((F.col(left_t) + upper) / bucket))))
    rb = right.withColumn("_bk", F.floor(F.col(right_t) / bucket))
    diff = F.col(right_t) - F.col(left_t)
    return lb.join(rb, [key, "_bk"], "inner").where(diff.between(lower, upper)).drop("_bk")


def numbered(df: DataFrame, key: str, order: list[str], t_col: str, out_col: str = "k",
             bucket: int = 60) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (whose first column is ``t_col``).

    Rows are numbered inside (key, time bucket) and offset by the row counts of
    the key's earlier buckets, taken from a small per-bucket summary, so a busy
    key is numbered by many tasks.
    """
    staged = df.withColumn("_bk", F.floor(F.col(t_col) / bucket))
    w = Window.partitionBy(key, "_bk").orderBy(*order)
    staged = staged.withColumn("_rn", F.row_number().over(w))
    sizes = staged.groupBy(key, "_bk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_bk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (staged.join(offsets, [key, "_bk"], "inner")
            .withColumn(out_col, F.col("_off") + F.col("_rn"))
            .drop("_bk", "_rn", "_off"))


def pair_in_order(left: DataFrame, right: DataFrame, key: str, left_order: list[str],
                  right_order: list[str], left_t: str, right_t: str,
                  matched: Column | None, left_cols: list[str], right_cols: list[str],
                  outcome_col: str = "outcome",
                  labels: tuple[str, str, str] = ("matched", "unmatched_left", "unmatched_right"),
                  ) -> DataFrame:
    """One-to-one matching: the k-th left row of a key meets the k-th right row.

    A candidate pair is matched when ``matched`` (a condition on the joined
    row; None means always) holds.  Every input row appears in exactly one
    output row: matched pairs once, every other row alone with the other
    side's columns NULL.  ``left_cols`` / ``right_cols`` are the output columns
    taken from each side (``key`` is added in front).
    """
    ln = numbered(left, key, left_order, left_t, "_k")
    rn = numbered(right, key, right_order, right_t, "_k")
    lsel = ln.select(key, "_k", F.struct(*left_cols).alias("_l"))
    rsel = rn.select(key, "_k", F.struct(*right_cols).alias("_r"))
    joined = lsel.join(rsel, [key, "_k"], "full_outer")
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    ok = both if matched is None else both & F.coalesce(matched, F.lit(False))
    null_l = F.lit(None).cast(lsel.schema["_l"].dataType)
    null_r = F.lit(None).cast(rsel.schema["_r"].dataType)

    def entry(lv, rv, label):
        return F.struct(lv.alias("l"), rv.alias("r"), F.lit(label).alias("o"))

    options = F.when(ok, F.array(entry(F.col("_l"), F.col("_r"), labels[0]))).otherwise(
        F.filter(
            F.array(
                F.when(F.col("_l").isNotNull(), entry(F.col("_l"), null_r, labels[1])),
                F.when(F.col("_r").isNotNull(), entry(null_l, F.col("_r"), labels[2])),
            ),
            lambda e: e.isNotNull(),
        )
    )
    out = joined.select(key, F.explode(options).alias("_e"))
    return out.select(key, *[F.col(f"_e.l.{c}").alias(c) for c in left_cols],
                      *[F.col(f"_e.r.{c}").alias(c) for c in right_cols],
                      F.col("_e.o").alias(outcome_col))
