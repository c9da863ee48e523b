"""Counters, tag lists and log scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counter(c: Column | str) -> Column:
    """An API counter (digit text) as a 64-bit integer; absent or unreadable gives 0."""
    return F.coalesce(_col(c).try_cast("long"), F.lit(0).cast("long"))


def whole_number(c: Column | str) -> Column:
    """Digit text (optionally signed) as a 64-bit integer; anything else gives 0.

    Unlike a plain cast, text such as ``12.5``, ``1e3`` or `` 7`` is not read.
    """
    c = _col(c)
    return F.coalesce(F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long")), F.lit(0).cast("long"))


def join_tags(c: Column | str) -> Column:
    """Tags joined by commas in the given order; null or empty gives ``""``."""
    return F.coalesce(F.array_join(_col(c), ","), F.lit(""))


def log_scale(c: Column | str) -> Column:
    """ln(1 + x) where a zero or null x gives null."""
    return F.log1p(F.nullif(_col(c).cast("double"), F.lit(0.0)))
