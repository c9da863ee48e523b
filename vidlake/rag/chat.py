"""Conversations: history per user turn, transcripts, model input messages, image captions."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYSTEM_TEMPLATE = ("You answer questions about a music channel's videos using the viewer comments below. "
                   "If they do not help, say so.\n\n{context}")


def messages_once(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): delivered copies of a message are equal, so any one is kept."""
    return turns.dropDuplicates(["conv_id", "turn"])


def with_history(turns: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Every user turn with the ordered (turn, role, text) messages before it.

    History grows with the square of a conversation's length; ``max_turns``
    keeps only that many most recent messages.
    """
    start = Window.unboundedPreceding if max_turns is None else -max_turns
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(start, -1)
    msgs = messages_once(turns)
    out = msgs.withColumn("history", F.collect_list(
        F.struct(F.col("turn").cast("int").alias("turn"), F.col("role"), F.col("text"))).over(w))
    out = out.filter(F.col("role") == "user")
    return out.select("conv_id", F.col("turn").cast("int"), "text", "history",
                      F.size("history").cast("int").alias("n_history"))


def last_with_history(turns: DataFrame) -> DataFrame:
    """As ``with_history``, for each conversation's last user turn only; every message is read once."""
    message = F.struct(F.col("turn").cast("int").alias("turn"), F.col("role"), F.col("text"))
    grouped = messages_once(turns).groupBy("conv_id").agg(
        F.max(F.when(F.col("role") == "user", message)).alias("last"), F.sort_array(F.collect_list(message)).alias("all"))
    return grouped.filter("last is not null").select(
        "conv_id", "last.turn", "last.text", F.filter("all", lambda m: m["turn"] < F.col("last.turn")).alias("history")
    ).withColumn("n_history", F.size("history").cast("int"))


def image_turns(turns: DataFrame) -> DataFrame:
    """User messages with an uploaded image: conv_id, turn, text, image, and the typed messages before it."""
    once = messages_once(turns).withColumn("turn", F.col("turn").cast("int"))
    asked = once.filter((F.col("role") == "user") & F.col("image").isNotNull()).select("conv_id", "turn", "text", "image")
    told = once.join(asked.select("conv_id").distinct(), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("all"))
    out = asked.join(told, "conv_id").withColumn("history", F.filter("all", lambda m: m["turn"] < F.col("turn"))).drop("all")
    return out.withColumn("n_history", F.size("history").cast("int"))


def transcripts(turns: DataFrame) -> DataFrame:
    """Per conversation, 'role: text' lines newest first, and the number of messages."""
    msgs = messages_once(turns)
    line = F.concat(F.col("role"), F.lit(": "), F.coalesce(F.col("text"), F.lit("")))
    grouped = msgs.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn"), line.alias("line"))), asc=False).alias("_l"))
    return grouped.select("conv_id", F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("transcript"),
                          F.size("_l").cast("int").alias("n_turns"))


PART = T.StructType([T.StructField("type", T.StringType()), T.StructField("text", T.StringType()),
                     T.StructField("image_url", T.StringType())])


def _part(kind: str, text: Column | None = None, url: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("type"),
                    (text if text is not None else F.lit(None).cast("string")).alias("text"),
                    (url if url is not None else F.lit(None).cast("string")).alias("image_url"))


def image_url(image: Column, mime: str = "image/jpeg") -> Column:
    """A data URL of the image bytes (base64 without line breaks)."""
    return F.concat(F.lit(f"data:{mime};base64,"), F.regexp_replace(F.base64(image), r"[\r\n]", ""))


def chat_messages(user_turns: DataFrame, system_template: str = SYSTEM_TEMPLATE) -> DataFrame:
    """Model input per user turn: system message with the context, history, then the user message.

    ``user_turns`` holds conv_id, turn, text, history (from ``with_history``),
    context and image (nullable).  The user message has a text part and, when
    an image was uploaded, an image part.
    """
    head, _, tail = system_template.partition("{context}")
    system = F.struct(F.lit("system").alias("role"),
                      F.array(_part("text", F.concat(F.lit(head), F.coalesce("context", F.lit("")), F.lit(tail))))
                      .alias("content"))
    past = F.transform("history", lambda h: F.struct(h["role"].alias("role"),
                                                     F.array(_part("text", F.coalesce(h["text"], F.lit(""))))
                                                     .alias("content")))
    parts = F.when(F.col("image").isNotNull(),
                   F.array(_part("text", F.coalesce("text", F.lit(""))), _part("image_url", None, image_url(F.col("image"))))
                   ).otherwise(F.array(_part("text", F.coalesce("text", F.lit("")))))
    user = F.struct(F.lit("user").alias("role"), parts.alias("content"))
    messages = F.concat(F.array(system), past, F.array(user))
    return user_turns.select("conv_id", "turn", messages.alias("messages"),
                             F.size(messages).cast("int").alias("n_messages"))


def with_image_query(turns: DataFrame, captioner: Callable[[bytes], str]) -> DataFrame:
    """User turns with a caption of their image appended to the question text (no separator).

    ``captioner`` is a user-supplied function from image bytes to text, called
    once per image inside ``mapInPandas``.  Turns without an image keep their
    text; a failing caption is recorded in ``error``.
    """
    rows = messages_once(turns).filter(F.col("role") == "user").select("conv_id", F.col("turn").cast("int"),
                                                                       "text", "image")
    schema = T.StructType([T.StructField("conv_id", T.StringType()), T.StructField("turn", T.IntegerType()),
                           T.StructField("text", T.StringType()), T.StructField("has_image", T.BooleanType()),
                           T.StructField("caption", T.StringType()), T.StructField("question", T.StringType()),
                           T.StructField("error", T.StringType())])

    def run(batches):
        for pdf in batches:
            caps, errs, has = [], [], []
            for img in pdf["image"]:
                present = img is not None and not (isinstance(img, float) and pd.isna(img))
                has.append(present)
                if not present:
                    caps.append(None)
                    errs.append(None)
                    continue
                try:
                    caps.append(captioner(bytes(img)))
                    errs.append(None)
                except Exception as exc:
                    caps.append(None)
                    errs.append(f"{type(exc).__name__}: {exc}")
            texts = pdf["text"].tolist()
            question = [(t or "") + c if c is not None else t for t, c in zip(texts, caps)]
            yield pd.DataFrame({"conv_id": pdf["conv_id"], "turn": pdf["turn"].astype("int32"), "text": texts,
                                "has_image": has, "caption": caps, "question": question, "error": errs})

    return rows.mapInPandas(run, schema)
