"""Vectors scaled to whole numbers, so that inner products are exact and ties are real ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def scaled(vector: str, factor: int) -> Column:
    """Every component ``x`` as the whole number ``floor(factor * x)``, worked out in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(factor))))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows of a matrix; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
