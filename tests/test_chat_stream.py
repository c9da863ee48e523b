"""Histories of running conversations, however their messages arrive."""

import random

from pyspark.sql import functions as F

from vidlake.rag.chat import with_history
from vidlake.sources.tables import read_table
from vidlake.streaming import chat_stream
from vidlake.testing import spark_rows


def test_any_split_gives_the_same_histories():
    # Made-up chat turns.
    messages = [(i, "user" if i % 3 else "assistant", None if i == 4 else f"text {i}") for i in range(12)]
    whole = {r["turn"]: r for r in chat_stream.extend([], messages)[1]}
    for seed in range(20):
        pick = random.Random(seed)
        arriving, known, newest = pick.sample(messages, 12) + pick.sample(messages, 4), [], {}
        while arriving:
            n = pick.randint(1, 5)
            known, changed = chat_stream.extend(known, arriving[:n])
            newest |= {r["turn"]: r for r in changed}
            arriving = arriving[n:]
        assert newest == whole and chat_stream.extend(known, messages)[1] == []


def test_stream_equals_the_batch_job(spark, odd, scratch):
    turns = read_table(spark, odd, "chat_turns").select("conv_id", "turn", "role", "text")
    late = F.pmod(F.xxhash64("conv_id", "turn"), F.lit(2)) == 0
    for wave, part in enumerate((turns.filter(late), turns.filter(~late), turns.limit(5))):
        part.repartition(2).write.json(f"{scratch}/landing/{wave}")
        found = chat_stream.run_until_caught_up(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint", 1)
    want = with_history(read_table(spark, odd, "chat_turns"))
    assert spark_rows(found) == spark_rows(want.select(*found.columns))
