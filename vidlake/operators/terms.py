"""Term extraction and counting over whole comment tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.text import extract_terms

# Stopwords removed before the second frequency count: common Japanese
# particles, suffixes and fillers of comment text.
DEFAULT_STOPWORDS = ("さん", "の", "こと", "ん", "人", "笑", "私", "です", "さ")


def terms(df: DataFrame, key: str, text: str, analyzer: Callable[[str], list[str]] | None = None) -> DataFrame:
    """One row per term occurrence: ``key``, 0-based position and term, in text order.

    By default terms are runs of Han, Katakana, or Latin letters and digits,
    taken natively.  ``analyzer`` (a function from text to its terms, such as
    a morphological analyzer keeping nouns) runs instead in an Arrow-batched
    UDF, created once per Python worker.
    """
    if analyzer is None:
        found = extract_terms(text)
    else:
        @F.pandas_udf(T.ArrayType(T.StringType()))
        def analyse(texts: pd.Series) -> pd.Series:
            return pd.Series([list(analyzer(t)) if isinstance(t, str) else [] for t in texts], dtype=object)
        found = analyse(F.col(text))
    return df.select(key, F.posexplode(found).alias("position", "term")).select(
        key, F.col("position").cast("int"), "term")


def term_counts(occurrences: DataFrame, stopwords: Sequence[str] = ()) -> DataFrame:
    """Occurrences per exact term (not documents), after removing ``stopwords``.

    The stopword list is a literal ``IN`` set, and counting is a partial
    aggregation, so a very common term costs one row per map task.
    """
    if stopwords:
        occurrences = occurrences.filter(~F.col("term").isin(list(stopwords)))
    return occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("n_occurrences"))


def term_weights(counts: DataFrame) -> DataFrame:
    """Each term's count over the largest count (the top term weighs 1.0)."""
    top = counts.agg(F.max("n_occurrences")).scalar()
    return counts.select("term", "n_occurrences",
                         (F.col("n_occurrences").cast("double") / top.cast("double")).alias("weight"))
