"""Prompt context from ranked hits, and printable citations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.vector import citation

# Longest newline-joined context handed to a model, in characters.
NEWLINE_LIMIT = 12000
STYLES = ("newline", "bullet", "paragraph")


def ordered_texts(hits: DataFrame, key: str = "question_id", rank: str = "rank", text: str = "text") -> DataFrame:
    """(key, texts): per ``key`` the hit texts in rank order (null as ''); a group holds at most k hits."""
    return (hits.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(rank), F.coalesce(F.col(text), F.lit(""))
                                                       .alias("t")))).alias("_h"))
            .select(key, F.transform("_h", lambda h: h["t"]).alias("texts")))


def style_context(texts, style: str, limit: int = NEWLINE_LIMIT):
    """The context column for an array of texts in one style."""
    if style == "newline":
        return F.substring(F.array_join(texts, "\n"), 1, limit)
    if style == "bullet":
        return F.array_join(F.transform(texts, lambda t: F.concat(F.lit("- "), t)), "\n")
    if style == "paragraph":
        return F.array_join(texts, "\n\n")
    raise ValueError(f"unknown context style {style!r}")


def assemble_context(hits: DataFrame, key: str = "question_id", rank: str = "rank", text: str = "text",
                     styles=STYLES, limit: int = NEWLINE_LIMIT) -> DataFrame:
    """One row per ``key`` and style: context (texts in rank order) and n_hits.

    ``newline`` joins by line breaks and cuts at ``limit`` characters;
    ``bullet`` prefixes each text with '- '; ``paragraph`` separates texts by
    a blank line.  Only the last is uncut, as in the apps that use them.
    """
    grouped = ordered_texts(hits, key, rank, text)
    items = [F.struct(F.lit(s).alias("style"), style_context(F.col("texts"), s, limit).alias("context"))
             for s in styles]
    return grouped.select(key, F.inline(F.array(*items)), F.size("texts").cast("int").alias("n_hits")).select(
        key, "style", "context", "n_hits")


def context_column(hits: DataFrame, key: str = "question_id", style: str = "newline",
                   rank: str = "rank", text: str = "text", limit: int = NEWLINE_LIMIT) -> DataFrame:
    """(key, context, n_hits) in one style."""
    grouped = ordered_texts(hits, key, rank, text)
    return grouped.select(key, style_context(F.col("texts"), style, limit).alias("context"),
                          F.size("texts").cast("int").alias("n_hits"))


def cite(hits: DataFrame, key: str = "question_id", rank: str = "rank", text: str = "text",
         score: str = "score") -> DataFrame:
    """One printable citation line per hit."""
    return hits.select(key, rank, citation(rank, text, score).alias("citation"))
