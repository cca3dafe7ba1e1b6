"""Dialogues seen by each of their participants, as chat training examples.

For every participant, the dialogue is rendered with that speaker as the
assistant and all others as named users. The mask marks the characters that the
assistant wrote, the only ones to learn from. System messages stay as they are.

A long dialogue comes in parts of ``part_turns`` turns, so that no task has to
hold one dialogue whole. Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64
SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """(conversation, participant, part, n_turns, text, mask) for every participant of every dialogue.

    Each turn reads ``<|assistant|>\\n...\\n``, ``<|user:name|>\\n...\\n`` or ``<|system|>\\n...\\n``.
    ``mask`` lists [start, end) in characters of ``text``, the line break after a
    reply included. A participant has every part of the dialogue, also those in which
    it is silent. Turns are ordered by number, then speaker and text; turns without a
    number come first. Repeated rows count once. A speaker without a name is
    ``unknown``, null texts are empty, and rows without a conversation are left out. A
    dialogue in which only the system speaks has no participant and gives no row.
    """
    rows = messages.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.nullif(F.trim(speaker), F.lit("")), F.lit(UNNAMED)).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("text")).distinct()
    participants = rows.filter(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("participant")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1).cast("long"))
    parts = rows.withColumn("part", part).groupBy("conversation", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    heading = F.transform("turns", lambda t: F.struct(
        (t["speaker"] == F.col("participant")).alias("own"),
        F.when(t["speaker"] == F.col("participant"), "<|assistant|>\n").when(t["speaker"] == SYSTEM, "<|system|>\n")
        .otherwise(F.concat(F.lit("<|user:"), t["speaker"], F.lit("|>\n"))).alias("head"),
        F.concat(t["text"], F.lit("\n")).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("mask"))

    def step(done, t):
        begin = done["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(done["mask"], F.array(F.array(begin, end))))
                        .otherwise(done["mask"]).alias("mask"))

    return parts.join(participants, "conversation").withColumn("turns", heading).select(
        F.col("conversation").alias(conversation), "participant", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("turns", start, step, lambda done: done["mask"]).alias("mask"))
