"""Vector tables: normalising, widening and packing, scanning and profiling."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.text import strip_unicode
from vidlake.functions.vector import is_zero, l2_norm, l2_normalize


def normalize(df: DataFrame, id_col: str = "vec_id", vec: str = "embedding") -> DataFrame:
    """(id, dim, norm, unit_embedding) for every non-null vector; zero vectors stay zero."""
    out = df.filter(F.col(vec).isNotNull()).select(
        id_col, F.size(vec).cast("int").alias("dim"), F.col(vec), l2_norm(vec).alias("norm"))
    return out.select(id_col, "dim", "norm", l2_normalize(vec, F.col("norm")).alias("unit_embedding"))


def column_names(dim: int) -> list[str]:
    """Wide column names ``000``, ``001``, ... for ``dim`` positions."""
    width = max(3, len(str(dim - 1)))
    return [str(i).zfill(width) for i in range(dim)]


def widen(df: DataFrame, dim: int, keep=("vec_id", "text"), vec: str = "embedding") -> DataFrame:
    """One column per position for vectors of exactly ``dim`` elements, plus ``keep`` columns."""
    rows = df.filter(F.size(vec) == dim)
    return rows.select(*keep, *[F.col(vec)[i].alias(name) for i, name in enumerate(column_names(dim))])


def pack(df: DataFrame, cols, keep=("vec_id", "text"), name: str = "embedding") -> DataFrame:
    """The inverse of ``widen``: the listed columns, in name order, as one array of doubles."""
    cols = sorted(cols)
    return df.select(*keep, F.array(*[F.col(f"`{c}`").cast("double") for c in cols]).alias(name))


def scan(df: DataFrame, dim: int, limit: int | None = None, id_col: str = "vec_id",
         cols=("vec_id", "text", "embedding"), vec: str = "embedding") -> DataFrame:
    """Rows whose vector has exactly ``dim`` elements; with ``limit``, the smallest ids only."""
    out = df.filter(F.col(vec).isNotNull() & (F.size(vec) == dim)).select(*cols)
    if limit is not None:
        out = out.orderBy(id_col).limit(limit)
    return out


def distinct_texts(df: DataFrame, text: str = "text", id_col: str = "vec_id",
                   carry=("comment_id", "encoder")) -> DataFrame:
    """One row per stripped non-empty text: the one with the smallest id.

    A min over a struct led by the id is a partial aggregation, so a text
    repeated many times is reduced on the map side.
    """
    rows = df.select(strip_unicode(text).alias(text), id_col, *carry).filter(
        F.col(text).isNotNull() & (F.length(text) > 0))
    best = rows.groupBy(text).agg(F.min(F.struct(id_col, *carry)).alias("_b"))
    return best.select(text, *[F.col("_b")[c].alias(c) for c in (id_col, *carry)])


def profile(df: DataFrame, group: str = "encoder", vec: str = "embedding") -> DataFrame:
    """Per group and dimension: count, norms, mean per-position variance and concentration.

    Concentration is the length of the mean unit vector of the non-zero rows:
    1 when all point one way, near 0 when spread.  Both come from running sums
    of whole vectors, so no row is taken apart.
    """
    rows = df.filter(F.col(vec).isNotNull()).select(
        group, F.size(vec).cast("int").alias("dim"), vec, l2_norm(vec).alias("_norm"))
    norms = rows.groupBy(group, "dim").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_norm").alias("mean_norm"),
        F.min("_norm").alias("min_norm"), F.max("_norm").alias("max_norm"),
        vector_to_array(Summarizer.variance(array_to_vector(vec))).alias("_var"))
    total = F.aggregate("_var", F.lit(0.0), lambda a, x: a + x)
    norms = norms.withColumn("mean_variance", F.when((F.col("n") > 1) & (F.col("dim") > 0), F.try_divide(total, F.col("dim"))))
    units = rows.filter("_norm > 0").select(group, "dim", array_to_vector(l2_normalize(vec, F.col("_norm"))).alias("_unit"))
    spread = units.groupBy(group, "dim").agg(
        l2_norm(vector_to_array(Summarizer.mean(F.col("_unit")))).alias("concentration"))
    out = norms.join(spread, [group, "dim"], "left")
    return out.select(group, "dim", "n", "mean_norm", "min_norm", "max_norm", "mean_variance", "concentration")


def drop_zero(df: DataFrame, vec: str = "embedding") -> DataFrame:
    """Rows whose vector is non-null and not all zeros."""
    return df.filter(F.col(vec).isNotNull() & ~is_zero(vec))
