"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-sized blocks."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import GAPS, saved

#: Words in a block, the unit that sources are given; one, so that no source is too small for a block.
BLOCK_WORDS = 1
#: Words, and rows, that a shard holds on average.
SHARD_WORDS = 1 << 16
SHARD_ROWS = 1 << 12
#: Shards whose words are added up together.
STRETCH = 1 << 12
#: Most times that a source, and each of its documents, is repeated.
MAX_REPEATS = 3
SEED = 7


def n_words(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{GAPS}]+")), F.lit(0)).cast("long")


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: each seat goes to the highest quotient weight / (2 * seats held + 1).

    Rounding weight / divisor gives the same seats, so the divisor is searched
    first and only the last few seats are given one by one.
    """
    held = np.zeros(len(weights), np.int64)
    if seats <= 0 or not weights.sum() > 0:
        return held
    low, high = 0.0, seats / weights.sum() * 2 + 1 / weights[weights > 0].min()
    for _ in range(100):
        middle = (low + high) / 2
        if (tried := np.floor(weights * middle + 0.5).astype(np.int64)).sum() <= seats:
            low, held = middle, tried
        else:
            high = middle
    queue = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(weights.tolist(), held.tolist(), strict=True)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        i = queue[0][1]
        held[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * held[i] + 1), i))
    return held


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_REPEATS) -> np.ndarray:
    """Share the sum of all sizes by weight; what exceeds ``most`` times a source's size goes to the others."""
    total, full = float(sizes.sum()), np.zeros(len(sizes), bool)
    while True:
        open_weight = weights[~full].sum()
        share = (total - most * sizes[full].sum()) / open_weight if open_weight else 0.0
        wanted = np.where(full, most * sizes, weights * share)
        if not (over := ~full & (wanted > most * sizes)).any():
            return wanted
        full |= over


def cycling_weights(n: int) -> np.ndarray:
    """Weights 1, 2, 3, repeating, for sources in code-point order."""
    return np.arange(n) % 3 + 1.0


def _words_before(totals: DataFrame) -> DataFrame:
    """``number, shard`` and the words of the source's earlier shards as ``before``, from ``number, shard, words``.

    Shards are added up in stretches first, so that no task holds all of a source's.
    """
    totals = totals.withColumn("stretch", F.expr(f"shard div {STRETCH}"))
    stretches = totals.groupBy("number", "stretch").agg(F.sum("words").alias("all"))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = stretches.withColumn("first", F.sum("all").over(earlier) - F.col("all")).drop("all")
    within = Window.partitionBy("number", "stretch").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = totals.withColumn("inner", F.sum("words").over(within) - F.col("words")).join(stretches, ["number", "stretch"])
    return placed.select("number", "shard", (F.col("first") + F.col("inner")).alias("before"))


def _mixed(sized: DataFrame, sizes: DataFrame, weigh, most: int) -> DataFrame:
    """``sized`` (``source, size, lot`` and more) with ``source_size, target, taken, copies``.

    ``lot`` is a seeded hash that orders documents and deals them to shards.
    """
    # One row per source, a name for where documents come from.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy(F.col("source").asc_nulls_last()).toPandas()
    size, rows = sources["size"].to_numpy(np.int64), sources["rows"].to_numpy(np.int64)
    target = targets(size.astype(np.float64), np.asarray(weigh(len(sources)), np.float64), most)
    words = apportion(target, round(target.sum() / BLOCK_WORDS)) * BLOCK_WORDS
    plan = pa.table({
        "name": pa.array(sources["source"], pa.string()), "number": np.arange(len(sources)), "source_size": size, "target": target,
        "words": np.where(target >= most * size, most * size, words), "shards": np.maximum(1, np.maximum(-(-size // SHARD_WORDS), -(-rows // SHARD_ROWS))),
    })
    plan = F.broadcast(sized.sparkSession.createDataFrame(plan))

    def dealt(documents: DataFrame) -> DataFrame:
        return documents.join(plan, F.col("source").eqNullSafe(F.col("name")), "left").withColumn("shard", F.pmod("lot", "shards"))

    before = _words_before(dealt(sizes).groupBy("number", "shard").agg(F.sum("size").alias("words")))
    running = Window.partitionBy("number", "shard").orderBy("lot", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt(sized).join(before, ["number", "shard"], "left").withColumn("end", F.sum("size").over(running))
    # The source's documents stand in a circle, and the part of a round is taken
    # from a seeded place on.  A document is in it if its first word is, which
    # is equally likely for short and long ones.
    circle = F.greatest("source_size", F.lit(1))
    placed = placed.withColumns({
        "start": F.pmod(F.col("before") + F.col("end") - F.col("size") + F.pmod(F.xxhash64(F.lit(SEED), "name"), circle), circle),
        "rounds": F.floor(F.col("words") / circle), "over": F.pmod("words", circle),
    })
    ahead = F.least(F.greatest(F.col("over") - F.col("start"), F.lit(0)), F.col("size"))
    wrapped = F.least(F.greatest(F.col("start") + F.col("size") - circle, F.lit(0)), F.col("over"))
    return placed.withColumns({
        "taken": (F.col("rounds") * F.col("size") + ahead + wrapped).cast("long"),
        "copies": (F.col("rounds") + (F.col("start") < F.col("over")).cast("int")).cast("int"),
    }).drop("name", "number", "words", "shards", "shard", "before", "end", "start", "rounds", "over", "lot")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, *more: Column) -> DataFrame:
    text = F.col(text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), n_words(text).alias("size"),
        F.xxhash64(F.lit(SEED), F.col(id_column), text).alias("lot"), *more,
    )


def mix_report(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weigh=cycling_weights, most: int = MAX_REPEATS,
) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id, source, size, source_size, target, taken``.

    ``weigh(n)`` gives the weights of the n sources in code-point order, null last.
    The mix is as large as the corpus.  A source gets blocks of equal size up to
    its target.  Its documents stand in a circle in seeded order and are taken from
    a seeded place on, in several rounds where the target exceeds the source.
    Reruns agree.  One row per input row; null texts and texts without
    words have size 0 and give 0 words.
    """
    sized = saved(_sized(docs, id_column, text_column, source_column), "sizes")
    return _mixed(sized, sized, weigh, most).drop("copies")


def mix(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weigh=cycling_weights, most: int = MAX_REPEATS,
) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with all its columns.

    Documents stay whole, and long ones are as likely to be taken as short ones; a
    source may miss its target by part of one document.  Texts without words cost
    nothing and stay once.
    """
    sizes = saved(_sized(docs, id_column, text_column, source_column), "sizes")
    whole = _sized(docs, id_column, text_column, source_column, F.struct("*").alias("doc"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))
    mixed = _mixed(whole, sizes, weigh, most)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")
