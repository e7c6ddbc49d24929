"""Chat formatting: conversations as one marked-up text each, with the spans to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings.  A block is ROLE name BODY text END; texts of adjacent turns
#: of one role share a block, with NEXT between them.
ROLE, BODY, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, learn``.

    ``learn`` lists the spans of ``formatted`` under the loss mask, ``start`` (from
    0) and ``length`` in code points: each text of the assistant, without
    markup.  Turns are ordered by number, null first, then by role and text;
    repeated rows are turns of their own.  Null roles and texts are empty, and
    rows without a conversation id form one conversation.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"),
        escaped(F.coalesce(F.col(role_column), F.lit(""))).alias("role"),
        escaped(F.coalesce(F.col(text_column), F.lit(""))).alias("text"),
    )
    collected = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def marked(turn: Column, at: Column) -> Column:
        """A turn with the markup before it; the first turn of a role opens a block."""
        before = F.get("turns", at - 1)["role"]
        opening = F.concat(F.when(at > 0, END).otherwise(""), F.lit(ROLE), turn["role"], F.lit(BODY))
        return F.struct(F.when(before == turn["role"], NEXT).otherwise(opening).alias("markup"), turn["text"].alias("text"), (turn["role"] == LEARNED_ROLE).alias("learn"))

    def add_span(spans: Column, part: Column) -> Column:
        start = spans["end"] + F.length(part["markup"])
        length = F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("end"), F.when(part["learn"], F.concat(spans["learn"], span)).otherwise(spans["learn"]).alias("learn"))

    parts = collected.select("conv_id", F.transform("turns", marked).alias("parts"))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("learn"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["markup"], p["text"])), "")
    return parts.select("conv_id", F.concat(text, F.lit(END)).alias("formatted"), F.aggregate("parts", nothing, add_span)["learn"].alias("learn"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(block, len(ROLE) + 1, F.length(block)), BODY, 1))
        texts = F.split(F.substring_index(block, BODY, -1), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, learn: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(learn, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_report(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and digests of what was read."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("learn")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
