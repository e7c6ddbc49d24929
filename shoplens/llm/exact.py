"""Exact deduplication: a Bloom filter of repeated digests lets unique documents pass without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import GAPS, saved

#: The filter has 2^FILTER_BITS cells, packed into words of 64; it is broadcast,
#: and takes at most 16 bytes a word: 2^20 words, 16 MB, whatever the input.
FILTER_BITS = 26


def normal_digest(text: Column) -> Column:
    """SHA-256, in hex, of a text without its white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{GAPS}]+", ""), 256)


def _bits(digest: Column, start: int, digits: int) -> Column:
    """``digits`` hex digits of a digest, as a number."""
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("long")


def _word(digest: Column) -> Column:
    return _bits(digest, 1, 8).bitwiseAND(F.lit((1 << (FILTER_BITS - 6)) - 1))


def _cell(digest: Column) -> Column:
    return _bits(digest, 9, 2).bitwiseAND(F.lit(63)).cast("int")


def repeat_filter(digests: DataFrame) -> DataFrame:
    """First pass: the filter's words, with a bit set for each cell that two or more digests hit.

    A digest has one cell, and hits are summed before the shuffle: a task sends at
    most one short row for each digest, and one for all copies of a text.
    """
    hits = digests.select(_word(F.col("digest")).alias("word"), _cell(F.col("digest")).alias("cell"))
    twice = hits.groupBy("word", "cell").count().where("count > 1")
    return twice.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cell)")).alias("repeated"))


def _probed(digests: DataFrame, cells: DataFrame) -> DataFrame:
    """Second pass: ``digests`` with ``maybe`` true wherever the filter can't rule out a repeat."""
    word = digests.withColumn("word", _word(F.col("digest"))).join(F.broadcast(cells), "word", "left")
    hit = F.call_function("shiftright", F.col("repeated"), _cell(F.col("digest"))).bitwiseAND(F.lit(1)) == 1
    return word.withColumn("maybe", F.coalesce(hit, F.lit(False))).drop("word", "repeated")


def _first(*columns: str) -> Column:
    """Order in a group: the longest text, then the smallest id with null last, then ``columns``."""
    return F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", *columns)


def _digests(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), F.length(text).alias("chars"), normal_digest(text).alias("digest"), *more)


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its group of equal texts and whether it is the one that stays.

    Texts are equal when they match after deleting white space.  The longest
    original stays, then the smallest id (null last), then one of the rows that
    repeat that id.  Returns one row per input row: ``doc_id, keep_id,
    group_size, kept, text_sha256``.  A null text counts as empty.

    Digests that the filter rules out are unique and pass straight through; only
    the others are grouped.  The filter has a fixed size: past some hundred
    million documents it fills up and more unique digests take the grouped path,
    with the same result.
    """
    digests = saved(_digests(docs, id_column, text_column, F.monotonically_increasing_id().alias("row")), "digests")
    probed = _probed(digests, repeat_filter(digests))
    alone = probed.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    suspects = probed.where("maybe")
    # Stored, so that the join deals out both sides itself and Spark can split a large group.
    groups = saved(suspects.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(_first("row")).alias("first")), "digest-groups")
    grouped = suspects.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    return alone.unionByName(grouped).withColumnRenamed("digest", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay (see ``exact_groups``), with all their columns.

    Documents with a unique digest are never shuffled.  Rows that repeat both id
    and text leave one row.
    """
    digests = saved(_digests(docs, id_column, text_column), "digests")
    cells = repeat_filter(digests)
    probed = _probed(_digests(docs, id_column, text_column, F.struct("*").alias("doc")), cells)
    suspects = _probed(digests, cells).where("maybe")
    stays = suspects.groupBy("digest").agg(F.min(_first()).alias("first")).select("digest", (-F.col("first.chars")).alias("chars"), F.col("first.doc_id").alias("keep_id"))
    # Copies meet on digest, length and id, so a large group spreads over many tasks.
    repeated = probed.where("maybe").alias("d").join(
        stays.alias("s"),
        (F.col("d.digest") == F.col("s.digest")) & (F.col("d.chars") == F.col("s.chars")) & F.col("d.doc_id").eqNullSafe(F.col("s.keep_id")),
    )
    one_each = repeated.select("d.doc", "d.digest").dropDuplicates(["digest"])
    return probed.where("not maybe").select("doc").unionByName(one_each.select("doc")).select("doc.*")
