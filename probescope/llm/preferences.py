"""Preference pairs as training text: one prompt, two completions, and a mask.

A pair is two conversations, the one that was preferred and the one that was
not.  They begin alike: the turns up to the first difference are the prompt and
are written once.  What follows on either side is a completion, in which only
the assistant's words are trained.

The result has one row per turn, so a pair may be of any length, and the rows of
a pair in the order of their turns make up its record.  Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probescope.session import stored

CHOSEN, REJECTED, PROMPT = "chosen", "rejected", "prompt"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def preference_segments(turns: DataFrame, pair: str = "pair_id", side: str = "side", turn: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """``(pair, part, turn, role, masked, trained)`` for the turns of each pair.

    ``side`` of the input is ``chosen`` or ``rejected``; other rows and rows
    without a pair are left out.  ``part`` is ``prompt``, ``chosen`` or
    ``rejected``.  The text of a turn is ``masked`` followed by ``trained``;
    only the answers of an ``assistant`` in a completion are trained.

    The prompt ends before the first turn number at which the two sides don't
    hold the same rows, as often.  Sides that are alike throughout give a
    prompt only, and a side without turns an empty prompt.  A null turn number
    counts as before all others, a null role as ``user``, a null text as empty.
    """
    turns = turns.select(F.col(pair).alias("pair"), F.col(side).alias("side"),
                         F.coalesce(F.col(turn).cast("bigint"), F.lit(-1)).alias("at"), F.col(turn).alias("turn"),
                         F.coalesce(F.col(role), F.lit("user")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = turns.where(F.col("pair").isNotNull() & F.col("side").isin(CHOSEN, REJECTED))

    # Turns are compared by the hashes of their texts; the texts stay where they are.
    excess = F.sum(F.when(F.col("side") == CHOSEN, 1).otherwise(-1))
    differing = turns.groupBy("pair", "at", "role", F.xxhash64("text"), F.octet_length("text")).agg(excess.alias("excess"))
    # Stored, so that Spark can split the join where one pair has very many turns.
    ends = stored(differing.where("excess <> 0").groupBy("pair").agg(F.min("at").alias("end")), "prompt-ends")

    common = F.col("end").isNull() | (F.col("at") < F.col("end"))
    part = F.when(common, F.lit(PROMPT)).otherwise(F.col("side"))
    start = F.concat(F.lit(TURN_START), "role", F.lit("\n"))
    answer = F.concat("text", F.lit(TURN_END + "\n"))
    trained = ~common & (F.col("role") == "assistant")
    return (turns.join(ends, "pair", "left").where(~common | (F.col("side") == CHOSEN))
            .select(F.col("pair").alias(pair), part.alias("part"), F.col("turn").alias(turn), F.col("role").alias(role),
                    F.when(trained, start).otherwise(F.concat(start, answer)).alias("masked"),
                    F.when(trained, answer).otherwise("").alias("trained")))
