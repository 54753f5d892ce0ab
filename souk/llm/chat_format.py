"""Chat rendering of logged conversations, without the logs that longer logs repeat.

Services often log a conversation again after every turn, so that a log of eight turns comes
with seven shorter ones. Each log gets a rolling hash of its first 1, 2, ... turns. A log whose
whole hash is also the hash of the first turns of a longer log is one of its earlier states; an
anti-join drops it. Of equal logs, the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"<\|(im_start|im_end)\|>"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: chat, pos (1, 2, ...), n (turns of the chat), role, text, and the
    rolling hash (a, b) of all turns up to this one.

    Turns that are repeated in all columns count once. Rows without a conversation id belong to
    no conversation and are left out. A missing text is empty, a missing role is ``user``, and
    turns with the same number follow each other by role and text.
    """
    turns = conversations.select(
        F.col("conv_id").alias("chat"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).filter("chat is not null")
    in_order = Window.partitionBy("chat").orderBy("turn", "role", "text")
    this = F.struct("turn", "role", "text")
    numbered = (turns
                .withColumn("again", F.coalesce(this.eqNullSafe(F.lag(this).over(in_order)), F.lit(False)))
                .withColumn("pos", F.dense_rank().over(in_order))
                .withColumn("n", F.max("pos").over(Window.partitionBy("chat")))
                .filter("not again"))
    # each turn is hashed together with its place, so the order of turns counts
    return (numbered
            .withColumn("a", F.bit_xor(F.xxhash64("pos", "role", "text")).over(in_order))
            .withColumn("b", F.bit_xor(F.xxhash64("text", "role", "pos")).over(in_order))
            .select("chat", "pos", "n", "role", "text", "a", "b"))


def maximal_chats(turns: DataFrame) -> DataFrame:
    """The ids of the chats that are neither the beginning nor a later copy of another one."""
    states = turns.select("chat", "pos", "n", "a", "b")
    known = states.groupBy("a", "b", "pos").agg(
        F.max("n").alias("longest"),
        F.min(F.when(F.col("pos") == F.col("n"), F.col("chat"))).alias("keeper"))
    whole = states.filter("pos = n")
    covered = ((whole.a == known.a) & (whole.b == known.b) & (whole.pos == known.pos)
               & ((known.longest > whole.n) | (known.keeper < whole.chat)))
    return whole.join(known, covered, "left_anti").select("chat")


def render_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, chat``: each maximal conversation in ChatML.

    Markers that stand in a turn's own text are spaced out, so that a text can't open a turn.
    """
    turns = numbered_turns(conversations)
    plain = lambda c: F.regexp_replace(c, MARKS, "<| $1 |>")
    line = F.concat(F.lit("<|im_start|>"), plain(F.col("role")), F.lit("\n"), plain(F.col("text")),
                    F.lit("<|im_end|>\n"))
    return (turns.join(maximal_chats(turns), "chat", "left_semi")
            .groupBy("chat")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("pos", line.alias("line")))).alias("lines"))
            .select(F.col("chat").alias("conv_id"), "n_turns", F.array_join("lines.line", "").alias("chat")))
