"""Chat conversations as training text, with a loss mask over what assistants say.

Neighbouring turns of one role share a block::

    <|turn|>role<|text|>first text<|next|>second text<|end|>

Strings in roles and texts that this template or common tokenizers read as
control marks get a backslash after their first character, and one more if
backslashes stand there already, so every text can be read back unchanged.
All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# What may follow the first character of a control mark: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans`` of ``conv_id, turn, role, text`` rows, one row for each conversation.

    Turns go by ``turn``, nulls last; ties go by role and text, and repeated
    rows stay.  Null roles and texts are empty.  ``loss_spans`` lists start
    (from 0) and length, in code points, of each text of ``trained_role``.
    Rows with a null ``conv_id`` form one conversation.  A conversation is
    formatted as a whole, so it has to fit into a task's memory.
    """
    said = F.struct(F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        # A turn opens a block unless the one before has its role, and closes it unless the next one has.
        opens = ~F.coalesce(F.get("turns", i - 1)["role"] == t["role"], F.lit(False))
        closes = ~F.coalesce(F.get("turns", i + 1)["role"] == t["role"], F.lit(False))
        return F.struct(
            F.when(opens, F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)).alias("head"), escape(t["text"]).alias("body"),
            F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("tail"), (t["role"] == trained_role).alias("trained"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    no_spans = F.array().cast("array<struct<start:int,length:int>>")

    def walk(state: Column, p: Column) -> Column:
        start, length = state["at"] + F.length(p["head"]), F.length(p["body"])
        spans = F.when(p["trained"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), length.alias("length"))))).otherwise(state["spans"])
        return F.struct((start + length + F.length(p["tail"])).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), no_spans.alias("spans"))
    return pieces.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
        F.aggregate("pieces", start, walk, lambda state: state["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""

    def block(b: Column) -> Column:
        role, body = F.substring_index(b, TEXT, 1), F.substring_index(F.substring_index(b, TEXT, -1), END, 1)
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != ""), block))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, read back and put together in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and trained text, read back from its formatted form."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
