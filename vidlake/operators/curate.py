"""Curation: typing, required-value filtering and one record per key.

``type_entity`` turns landed text into typed columns, ``drop_missing`` removes
rows without required values (before de-duplication, so a broken copy never
wins), ``curate`` keeps one record per run and key, and ``current_view`` keeps
one record per key across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.time import duration_seconds, to_instant
from vidlake.operators.dedup import latest_per_key
from vidlake.schemas import Entity


def type_entity(raw: DataFrame, entity: Entity) -> DataFrame:
    """Landed rows with ``published_at`` as a timestamp and derived columns added.

    Columns come out in curated order; no row is dropped.
    """
    cols = []
    for name in entity.raw_columns:
        if name == "published_at":
            cols.append(to_instant("published_at").alias("published_at"))
        else:
            cols.append(F.col(name))
    if "total_seconds" in entity.derived:
        cols.append(duration_seconds("duration").alias("total_seconds"))
    return raw.select(F.col("run_id"), *cols)


def drop_missing(df: DataFrame, required) -> DataFrame:
    """Rows where every required column is non-null."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def curate(raw: DataFrame, entity: Entity) -> DataFrame:
    """Curated rows of every run: typed, filtered, one row per run and key."""
    typed = drop_missing(type_entity(raw, entity), entity.required)
    order = ["published_at", *entity.tiebreak]
    out = latest_per_key(typed, ["run_id", entity.key], order)
    return out.select(*entity.curated_columns)


def current_view(rows: DataFrame, entity: Entity) -> DataFrame:
    """One row per key across runs; ``run_id`` breaks the last ties.

    ``rows`` may be curated rows or typed and filtered landed rows: picking the
    greatest row per key is associative, so reducing per run first and then
    across runs gives the same row as one reduction over everything, and the
    second shuffle can be skipped.
    """
    order = ["published_at", *entity.tiebreak, "run_id"]
    out = latest_per_key(rows, [entity.key], order)
    return out.select(*entity.curated_columns)


def current_from_raw(raw: DataFrame, entity: Entity) -> DataFrame:
    """The current view straight from landed rows, in one aggregation."""
    typed = drop_missing(type_entity(raw, entity), entity.required)
    return current_view(typed, entity)


def filter_hits(df: DataFrame, col: str, minimum) -> DataFrame:
    """Rows whose ``col`` is at least ``minimum``; null never qualifies."""
    return df.filter(F.col(col) >= F.lit(minimum))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text is non-null and not empty after Unicode stripping."""
    from vidlake.functions.text import strip_unicode
    return df.filter(F.col(col).isNotNull() & (F.length(strip_unicode(col)) > 0))
