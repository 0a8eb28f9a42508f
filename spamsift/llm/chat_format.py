"""Format conversations as training text, with a loss mask, in Spark expressions.

Turns are sorted, adjacent turns of one role share a block, and a conversation
becomes one string:

    <|turn|>user<|text|>first<|next|>second<|end|>
    <|turn|>assistant<|text|>reply<|end|>

Texts and roles cannot imitate a marker: a `<` that begins one is escaped with
a backslash before its bar, and `parse` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    """Text in which no marker can begin; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss, its character
    spans (start, length) that a model is trained on: the texts of role `learn`.

    Turns go by number, equal numbers by role and text, null numbers first.  A
    null role or text counts as empty; repeated rows stay repeated turns; rows
    without a conversation id form one conversation.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        escape(F.col(text)).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    begins = ~F.col("role").eqNullSafe(F.lag("role").over(order))
    ends = ~F.col("role").eqNullSafe(F.lead("role").over(order))
    placed = rows.select(
        "*", F.when(begins, F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))).otherwise("<|next|>").alias("head"),
        F.when(ends, "<|end|>\n").otherwise("").alias("tail"), F.row_number().over(order).alias("at"))
    width = F.length("head") + F.length("text") + F.length("tail")
    start = F.sum(width.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("text") - F.length("tail")
    item = F.struct("at", F.concat("head", "text", "tail").alias("piece"), start.alias("start"), F.length("text").alias("length"), (F.col("role") == learn).alias("learn"))
    sorted_ = placed.select("conv_id", item.alias("item")).groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return sorted_.select(
        "conv_id", F.array_join("items.piece", "").alias("formatted"),
        F.transform(F.filter("items", lambda i: i["learn"]), lambda i: F.struct(i["start"].alias("start"), i["length"].alias("length"))).alias("loss"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: array of (role, text)."""
    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", 2)
        role = unescape(F.substring(F.get(parts, F.lit(0)), len("<|turn|>") + 1, 1 << 30))
        return F.transform(F.split(F.get(parts, F.lit(1)), r"<\|next\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def masked_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"])))
