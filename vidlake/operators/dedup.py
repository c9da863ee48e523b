"""De-duplication and per-group limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, each column descending, nulls last.

    Rows that tie on all of ``order`` are identical in every returned column
    when ``order`` holds all non-key columns, as curation arranges, so the
    result does not depend on partitioning.  ``row_number() == 1`` lets Spark
    put a partial group limit before the shuffle: each map task keeps one row
    per key, so a key holding a large share of the rows (a hot video,
    repeated copies) never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    limit: int, rank_col: str | None = None) -> DataFrame:
    """The first ``limit`` rows of each group of ``keys`` in ``order``.

    ``row_number`` filtered by a literal limit lets Spark insert a partial
    group limit before the shuffle, so each map task sends at most ``limit``
    rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= F.lit(limit))
    return out if rank_col else out.drop(name)


def cap_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cap: int,
                  page_size: int = 100) -> DataFrame:
    """At most ``min(page_size, cap)`` rows per group, as one API page would return."""
    return first_per_group(df, keys, order, min(page_size, cap))


def union_all(*parts: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
