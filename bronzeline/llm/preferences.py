"""Format preference pairs of conversations for training.

The turns that a chosen and a rejected conversation begin with in common are rendered
once, as the prompt.  What follows is each one's completion, with the character ranges
that count towards the loss: the text of assistant turns.  All else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def turn_text(turn: Column) -> Column:
    return F.coalesce(turn["text"], F.lit(""))


def turn_head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Turns as text: a line with the role, then what was said."""
    return F.array_join(F.transform(turns, lambda t: F.concat(turn_head(t), turn_text(t), F.lit("\n"))), "")


def learned_ranges(turns: Column) -> Column:
    """Start and end, in code points of the rendered turns, of every assistant text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn_head(turn))
        end = begin + F.length(turn_text(turn))
        counts = (turn["role"] == LEARNED_ROLE) & (end > begin)
        more = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(counts, F.concat(state["ranges"], more))
                        .otherwise(state["ranges"]).alias("ranges"))

    return F.aggregate(turns, start, add, lambda s: s["ranges"])


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns, role and text alike, that both begin with."""
    same = F.transform(chosen, lambda t, i: (i < F.size(rejected)) & t["role"].eqNullSafe(F.get(rejected, i)["role"])
                       & t["text"].eqNullSafe(F.get(rejected, i)["text"]))
    at = F.array_position(same, F.lit(False))
    return F.when(at > 0, at - 1).otherwise(F.size(chosen)).cast("int")


def format_pairs(pairs: DataFrame) -> DataFrame:
    """One training example for each row of ``pairs`` (pair_id, chosen, rejected: arrays of role and text).

    Returns pair_id, prompt_turns, prompt, and for either side its completion and the ranges that
    count.  Equal conversations have empty completions; a NULL conversation counts as one without
    turns, a NULL text as empty.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = pairs.select("pair_id", *[F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                                                 none).alias(c) for c in ("chosen", "rejected")])
    split = turns.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    sides = split.select("pair_id", "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("common"),
                         rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return sides.select("pair_id", "prompt_turns", rendered(F.col("common")).alias("prompt"),
                        rendered(F.col("chosen")).alias("chosen"), learned_ranges(F.col("chosen")).alias("chosen_ranges"),
                        rendered(F.col("rejected")).alias("rejected"), learned_ranges(F.col("rejected")).alias("rejected_ranges"))
