"""Timestamps and ISO-8601 durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, an optional fraction and Z or a +hh:mm offset.
# \z anchors at the very end, so a trailing line break does not pass.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Strict ISO-8601 duration P[nW][nD][T[nH][nM][nS]]; n is digits with an optional fraction.
_N = r"(\d+(?:\.\d+)?)"
STRICT_DURATION_PATTERN = rf"^P(?:{_N}W)?(?:{_N}D)?(?:T(?:{_N}H)?(?:{_N}M)?(?:{_N}S)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_instant(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp (UTC instant); anything else gives null.

    The shape is checked first so that dates without a time or zone, which a
    plain cast would accept in the session zone, are rejected; impossible
    dates such as 30 February fail the cast and also give null.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def _unit(c: Column, letter: str) -> Column:
    return F.coalesce(F.regexp_extract(c, rf"(\d+){letter}", 1).try_cast("long"), F.lit(0))


def duration_seconds(c: Column | str) -> Column:
    """Seconds of a duration by the lenient rule used for curation.

    3600·H + 60·M + S where each of H, M, S is the first digit run immediately
    followed by that upper-case letter, 0 if there is none.  Days are ignored,
    a month reads as minutes, ``PT1.5S`` gives 5 and null gives 0.  So does a
    duration whose seconds are too many for a long.
    """
    c = _col(c)
    hours = F.try_multiply(_unit(c, "H"), F.lit(3600))
    minutes = F.try_multiply(_unit(c, "M"), F.lit(60))
    return F.coalesce(F.try_add(F.try_add(hours, minutes), _unit(c, "S")), F.lit(0).cast("long"))


def strict_duration_seconds(c: Column | str) -> Column:
    """Seconds of a strict ISO-8601 duration ``P[nW][nD][T[nH][nM][nS]]``, floored.

    At least one unit must be present, and one after ``T`` when ``T`` is
    present.  Months, lower case, junk and null give null.
    """
    c = _col(c)
    weights = (604800, 86400, 3600, 60, 1)
    total = None
    for group, weight in enumerate(weights, start=1):
        part = F.coalesce(
            F.nullif(F.regexp_extract(c, STRICT_DURATION_PATTERN, group), F.lit(""))
            .try_cast("decimal(30,9)"),
            F.lit(0).cast("decimal(30,9)"),
        ) * F.lit(weight)
        total = part if total is None else total + part
    valid = c.rlike(STRICT_DURATION_PATTERN) & (c != F.lit("P")) & ~c.endswith("T")
    return F.when(valid, F.floor(total).try_cast("long"))
