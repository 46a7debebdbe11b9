"""Conversations as training text, with a mask of what the model learns to say.

A formatted conversation reads

    <|turn|>user<|text|>Hello<|next|>Anyone?<|end|><|turn|>assistant<|text|>Hi<|end|>

Turns of one role in a row share a header. In roles and texts every ``<|``
becomes ``<||``, so no text can be taken for a control string and the original
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss)`` for rows ``(conv_id, turn, role, text)``; further columns are ignored.

    ``loss`` lists start (from 0) and length, in code points, of each text of
    ``learned_role``; nothing else is learned. Turns go by number, null first;
    turns of one number by role and text. Repeated rows are repeated turns. A
    null role or text counts as empty. Rows without ``conv_id`` form one
    conversation. One conversation has to fit into one string.
    """
    spoken = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    header = F.concat(F.when(before.isNull(), "").otherwise(END), F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    placed = (
        spoken.withColumns({"place": F.row_number().over(order), "lead": F.when(before == F.col("role"), NEXT).otherwise(header)})
        .withColumn("piece", escaped(F.col("text")))
        .withColumn("end", F.sum(F.length("lead") + F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    length = F.length("piece")
    learned = F.struct((F.col("end") - length).cast("int").alias("start"), length.alias("length"))
    pieces = F.sort_array(F.collect_list(F.struct("place", F.concat("lead", "piece").alias("piece"))))
    # A conversation is already in one place by then, so that its pieces are joined once and without another shuffle.
    return placed.groupBy("conv_id").agg(
        F.concat(F.array_join(pieces["piece"], ""), F.lit(END)).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, learned))).alias("loss"),
    )


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation: an array of ``struct<role, text>`` in order, one for each input row."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(formatted, rf"\Q{TURN}\E"), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        role = unescaped(F.substring_index(block, TEXT, 1))
        texts = F.split(F.regexp_extract(block, rf"(?s)^.*?\Q{TEXT}\E(.*)\Q{END}\E$", 1), rf"\Q{NEXT}\E")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def read_learned(formatted: str | Column, loss: str | Column) -> Column:
    """The texts under the loss mask, in order, as they were before formatting."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(loss, lambda m: unescaped(F.substring(formatted, m["start"] + 1, m["length"])))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and gives counts and hashes of what was read.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` all learned texts end to end. Two corpora with equal digests
    train a model on the same texts.
    """
    chats = format_chats(turns)
    spoken = F.array_join(F.transform(read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(read_learned("formatted", "loss"), "")
    return chats.select(
        "conv_id",
        F.size(read_turns("formatted")).cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
