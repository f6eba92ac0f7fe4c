"""Conversations as training strings with a loss mask, in Spark expressions only.

Neighbouring turns of one role form a block::

    <|role|>user<|text|>first text<|next|>second text<|end|>

Inside roles and texts every ``<`` that is followed by backslashes (or none) and
``|`` gets one more backslash, so that no text can hold a mark; taking one away
restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_runs.

    Turns (conv_id, turn, role, text) are put in the order of their number, then role and text;
    a null number comes first, a null role or text is an empty one. Repeated rows are
    turns of their own. loss_runs has for each turn how many characters to skip and then how
    many to learn from, which only an assistant's text has.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def piece(turn: Column, place: Column) -> Column:
        before = F.get("turns", place - 1)["role"]
        opening = F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT))
        head = (F.when(place == 0, opening).when(before == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), (turn["role"] == "assistant").alias("learn"))

    pieces = gathered.select("conv_id", F.transform("turns", piece).alias("pieces"))
    size = F.char_length

    def run(p: Column) -> Column:
        # what an unlearned turn leaves unread is skipped as part of that turn
        return F.struct((size(p["head"]) + F.when(p["learn"], 0).otherwise(size(p["body"]))).alias("skip"),
                        F.when(p["learn"], size(p["body"])).otherwise(0).alias("learn"))

    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return pieces.select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"), F.transform("pieces", run).alias("loss_runs"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>")
        role = unescape(F.substring(parts[0], len(ROLE) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def step(done: Column, run: Column) -> Column:
        at = done["at"] + run["skip"]
        found = F.when(run["learn"] > 0, unescape(F.substring(formatted, at, run["learn"]))).otherwise("")
        return F.struct((at + run["learn"]).alias("at"), F.concat(done["text"], found).alias("text"))

    return F.aggregate(loss_runs, start, step)["text"]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the result."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_runs")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
