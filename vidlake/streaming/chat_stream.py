"""Give user turns their conversation's history as messages arrive.

The stream keeps each conversation's messages as keyed state, so a new message is
read once and earlier ones never again.  Every batch writes the histories that it
changed: those of new user turns, and of turns behind a message that came late.
The newest history of a turn is the right one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vidlake.sources.tables import path_exists

MESSAGE = "conv_id string, turn int, role string, text string"
HISTORY = "conv_id string, turn int, text string, history array<struct<turn: int, role: string, text: string>>, n_history int"


def extend(known: list[tuple], new: Iterable[tuple]) -> tuple[list[tuple], list[dict]]:
    """A conversation's messages (turn, role, text) with new ones, and the histories that these change.

    A turn that is known already is a repeated delivery and changes nothing.
    """
    messages = {m[0]: m for m in known}
    first = None
    for message in new:
        if message[0] not in messages:
            messages[message[0]] = message
            first = message[0] if first is None else min(first, message[0])
    ordered = sorted(messages.values(), key=lambda m: m[0])
    changed = [] if first is None else [
        {"turn": turn, "text": text, "history": [dict(zip(("turn", "role", "text"), m)) for m in ordered[:i]], "n_history": i}
        for i, (turn, role, text) in enumerate(ordered) if role == "user" and turn >= first]
    return ordered, changed


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    new = [(int(turn), role, None if pd.isna(text) else text)
           for batch in batches for turn, role, text in zip(batch["turn"], batch["role"], batch["text"])]
    known = [tuple(m) for m in json.loads(state.get[0])] if state.exists else []
    ordered, changed = extend(known, new)
    state.update((json.dumps(ordered),))
    for row in changed:  # one at a time: a long conversation has long histories
        yield pd.DataFrame([{"conv_id": key[0], **row}])


def run_until_caught_up(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every message file landed so far, then return the history of every user turn.

    ``landing`` holds JSON Lines with the columns of ``MESSAGE``.  Progress and
    conversations are kept under ``checkpoint``; a restart goes on from there, and
    a batch that it repeats replaces its own output.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    histories = reader.json(landing).groupBy("conv_id").applyInPandasWithState(
        _update, HISTORY, "messages string", "update", GroupStateTimeout.NoTimeout)
    query = (histories.writeStream.outputMode("update").trigger(availableNow=True).option("checkpointLocation", checkpoint)
             .foreachBatch(lambda rows, n: rows.write.mode("overwrite").parquet(f"{out}/batch={n}")).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_histories(spark, out)


def read_histories(spark: SparkSession, out: str) -> DataFrame:
    """The newest history of every user turn: conv_id, turn, text, history, n_history."""
    schema = T.StructType.fromDDL(HISTORY)
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(out)
    newest = Window.partitionBy("conv_id", "turn").orderBy(F.col("batch").desc())
    return rows.withColumn("_nth", F.row_number().over(newest)).filter("_nth = 1").select(*schema.names)
