"""Joins between videos and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASHING = ("published_at", "like_count")


def join_comments(videos: DataFrame, comments: DataFrame, on: str = "video_id") -> DataFrame:
    """Left join of videos with their comments on ``on``.

    Clashing ``published_at`` and ``like_count`` get ``_x`` (video) and ``_y``
    (comment); ``run_id`` of both sides is dropped.  Comments with no matching
    video, or a null key, drop out; videos without comments keep one row with
    null comment columns.
    """
    v = videos.drop("run_id")
    c = comments.drop("run_id").filter(F.col(on).isNotNull())
    for name in CLASHING:
        if name in v.columns:
            v = v.withColumnRenamed(name, f"{name}_x")
        if name in c.columns:
            c = c.withColumnRenamed(name, f"{name}_y")
    # Written as matched pairs plus unmatched parents rather than one outer
    # join: adaptive execution may split a skewed key of an inner join on
    # either side, while an outer join can only be split on its preserved
    # side, and one video can hold a large share of all comments.
    matched = v.join(c, on, "inner")
    unmatched = v.join(c.select(on).distinct(), on, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *v.columns, *[x for x in c.columns if x != on])


def without_children(parents: DataFrame, children: DataFrame, on: str = "video_id") -> DataFrame:
    """Parent rows whose key no child row carries (an anti join)."""
    return parents.join(children.select(on).filter(F.col(on).isNotNull()), on, "left_anti")


def count_children(parents: DataFrame, children: DataFrame, on: str, name: str) -> DataFrame:
    """Parents with the number of child rows carrying their key (0 if none).

    Children are counted per key before the join, with a partial aggregation,
    so a key holding a large share of the children costs one row per map task.
    """
    counts = children.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias(name))
    return parents.join(counts, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
