"""Preference pairs for training: one prompt, and a preferred and a rejected completion with loss masks.

The turns that both conversations begin with make the prompt, which is rendered
once.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, with its role and text.
TURN = "<|%s|>\n%s<|end|>\n"

#: Only turns of this role are trained on.
TRAINED_ROLE = "assistant"


def _messages(side: str) -> Column:
    """The messages of one side at one turn, in an order that does not depend on Spark's."""
    return F.array_sort(F.collect_list(F.when(F.col("side") == side, F.struct("role", "text"))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, turn_format: str = TURN, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Per pair ``prompt``, and ``chosen`` and ``rejected`` as lists of ``text`` with ``trained``, the loss mask.

    Both inputs have the columns ``pair_id, turn, role, text``, one row for
    each turn.  The prompt holds the turns before the first one that differs
    in role or text or that one side lacks.  Completions hold the others, of
    which the ``trained_role`` counts.  Sides without further turns are empty
    lists, so a pair of equal conversations is a prompt alone.  Null roles
    count as users and null texts as empty; turns without a number come first;
    rows with the same turn number form one turn, and exact repeats of a row count once.
    """
    rows = lambda df, side: df.select("pair_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(side).alias("side"))
    sides = rows(chosen, "chosen").unionByName(rows(rejected, "rejected")).distinct()
    turns = sides.groupBy("pair_id", "turn").agg(_messages("chosen").alias("chosen"), _messages("rejected").alias("rejected"))
    pairs = turns.groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "chosen", "rejected"))).alias("turns"))
    differs = F.array_position(F.transform("turns", lambda t: t["chosen"] != t["rejected"]), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("turns")).cast("int")
    pairs = pairs.select("pair_id", "turns", shared.alias("shared"))

    render = lambda m: F.format_string(turn_format, m["role"], m["text"])
    first = F.slice("turns", F.lit(1), F.col("shared"))
    rest = F.slice("turns", F.col("shared") + 1, F.size("turns"))
    prompt = F.array_join(F.transform(F.flatten(F.transform(first, lambda t: t["chosen"])), render), "")
    completion = lambda side: F.transform(
        F.flatten(F.transform(rest, lambda t: t[side])), lambda m: F.struct(render(m).alias("text"), (m["role"] == trained_role).alias("trained"))
    )
    return pairs.select("pair_id", prompt.alias("prompt"), completion("chosen").alias("chosen"), completion("rejected").alias("rejected"), F.col("shared").cast("long").alias("n_shared_turns"))
