"""Training text from preference pairs: one prompt, two completions.

A chosen and a rejected conversation usually begin alike.  What they share is
rendered once, as the prompt; what follows becomes a pair of completions in
which only the assistant's own words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversation(turns: DataFrame, name: str) -> DataFrame:
    """One row per pair with its turns in order; a turn that was delivered twice counts once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.filter("pair_id is not null").groupBy("pair_id").agg(F.array_sort(F.collect_set(turn)).alias("t"))
            .select("pair_id", F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias(name)))


def _head(t: Column) -> Column:
    return F.concat(F.lit("<|"), t["role"], F.lit("|>\n"))


def render(turns: Column) -> Column:
    """Conversation text: each turn with its role in front and an end mark behind."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit("<|end|>\n"))), "")


def learned(turns: Column) -> Column:
    """Ranges (code points, end exclusive) of the rendered turns that a loss should count: what the assistant says."""
    ranges = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(ranges).alias("found"))

    def step(acc: Column, t: Column) -> Column:
        begin = acc["at"] + F.length(_head(t))
        end = begin + F.length(t["text"]) + F.lit(len("<|end|>"))
        own = F.array(F.struct(begin.alias("start"), end.alias("end"))).cast(ranges)
        return F.struct((end + 1).alias("at"), F.when(t["role"] == "assistant", F.concat(acc["found"], own)).otherwise(acc["found"]).alias("found"))

    return F.aggregate(turns, start, step, lambda acc: acc["found"])


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and masked completions of each pair of conversations (pair_id, turn, role, text).

    ``shared_turns`` is the longest common prefix by role and text.  The mask
    columns hold the ranges of each completion that are to be learned.

    Pairs without an id or without one of the sides have nothing to compare and
    are left out.  Null roles and texts count as empty.  Equal conversations
    give two empty completions.  Other columns are ignored.
    """
    pairs = _conversation(chosen, "c").join(_conversation(rejected, "r"), "pair_id")
    both = F.arrays_zip(F.col("c"), F.col("r"))
    shared = F.aggregate(both, F.struct(F.lit(0).alias("n"), F.lit(True).alias("same")), lambda acc, x: F.struct(
        (acc["n"] + (acc["same"] & x["c"].eqNullSafe(x["r"])).cast("int")).alias("n"),
        (acc["same"] & x["c"].eqNullSafe(x["r"])).alias("same")), lambda acc: acc["n"])
    pairs = pairs.withColumn("shared_turns", shared)
    after = lambda c: F.slice(c, F.col("shared_turns") + 1, F.size(c))
    pairs = pairs.select("pair_id", "shared_turns", F.slice("c", F.lit(1), F.col("shared_turns")).alias("p"),
                         after("c").alias("c"), after("r").alias("r"))
    return pairs.select("pair_id", "shared_turns", render(F.col("p")).alias("prompt"),
                        render(F.col("c")).alias("chosen"), learned(F.col("c")).alias("chosen_mask"),
                        render(F.col("r")).alias("rejected"), learned(F.col("r")).alias("rejected_mask"))
