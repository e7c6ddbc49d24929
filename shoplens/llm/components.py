"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node that each node of ``links`` (``a, b``) can reach, as ``node, root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour.  Chains
    halve at each turn, so the number of turns grows with the logarithm of the
    longest path.  Neighbours meet only in minima, which are merged before the
    shuffle, and in joins.  Minima are stored before they are joined back, so that
    both sides of the join are dealt out anew and Spark can split a node with very
    many neighbours over several tasks.
    """
    pairs = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    before = None
    while (state := _state(pairs)) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), name)
        large = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), name)
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")), name)
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        pairs = saved(small.select("p.*").where("a <> b").distinct(), name)
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    """A value that changes whenever the set of pairs does."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
