"""Turning texts into vectors.

``hashing_embedding`` is a native, model-free encoder: the text's tokens
(lower-cased runs of one script) are hashed into ``dim`` signed buckets
(feature hashing) and the counts are scaled to unit length.  It is lexical,
so it finds shared words rather than shared meaning, but it needs no model
and runs inside the JVM.

``embed`` calls a user-supplied encoder instead: a function from a list of
texts to an (n, d) array, called in batches of ``batch_size`` inside
``mapInPandas`` so each task loads the model once and every call is batched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


TOKEN_PATTERN = r"\p{IsHan}+|\p{IsHiragana}+|[\p{IsKatakana}ー]+|[\p{L}\p{N}]+"
HASHING_ENCODER = "hashing-{dim}"
# Texts whose counts are held in double precision at a time.
ROWS_IN_MEMORY = 1024


def _densify(dim: int, normalize: bool):
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def densify(buckets: pa.Array, signs: pa.Array) -> pa.Array:
        """Texts become rows of a matrix, some at a time; null stays null."""
        n = len(buckets)
        ends = np.concatenate([[0], np.cumsum(buckets.value_lengths().fill_null(0).to_numpy())])
        bucket, sign = buckets.flatten().to_numpy(), signs.flatten().to_numpy()
        out = np.empty((n, dim), np.float32)
        for at in range(0, n, ROWS_IN_MEMORY):
            some = ends[at:at + ROWS_IN_MEMORY + 1]
            own, m = slice(some[0], some[-1]), len(some) - 1
            cells = np.repeat(np.arange(m), np.diff(some)) * dim + bucket[own]
            rows = np.bincount(cells, weights=sign[own], minlength=m * dim).reshape(m, dim)
            if normalize:
                norms = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
                rows = rows / np.where(norms > 0, norms, 1)
            out[at:at + m] = rows
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * dim), pa.array(out.ravel()), mask=buckets.is_null())
    # Else a filter on the vectors, such as one for nulls, would encode every text a second time in another Python process.
    return densify.asNondeterministic()


def hashing_embedding(text: Column | str, dim: int = 384, normalize: bool = True) -> Column:
    """A ``dim``-element feature-hashing vector of the text's tokens (null for null text).

    Tokenising and hashing run in the JVM; only the bucket ids cross to
    Python, where an Arrow-batched UDF adds them into a dense vector.
    """
    t = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.lower(t), F.lit(f"({TOKEN_PATTERN})"), 1)
    buckets = F.transform(tokens, lambda tok: F.pmod(F.xxhash64(tok), F.lit(dim)).cast("int"))
    signs = F.transform(tokens, lambda tok: F.when(
        F.pmod(F.xxhash64(F.concat(F.lit("#"), tok)), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0)))
    return F.when(t.isNotNull(), _densify(dim, normalize)(buckets, signs))


def embed(df: DataFrame, text: str, encoder: Callable | None = None, batch_size: int = 64,
          normalize: bool = True, dim: int = 384, out_col: str = "embedding") -> DataFrame:
    """``df`` with one vector per text in ``out_col`` (null for null text).

    Without an encoder the native hashing encoder is used.  With one, texts
    are sent in batches of ``batch_size``; vectors are scaled to unit length
    when ``normalize`` is set and stored as floats.
    """
    if encoder is None:
        return df.withColumn(out_col, hashing_embedding(text, dim, normalize))
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        for pdf in batches:
            texts = pdf[text].tolist()
            vectors: list = [None] * len(texts)
            todo = [i for i, t in enumerate(texts) if isinstance(t, str)]
            for start in range(0, len(todo), batch_size):
                idx = todo[start:start + batch_size]
                mat = np.asarray(encoder([texts[i] for i in idx]), dtype=np.float64)
                if normalize:
                    norms = np.linalg.norm(mat, axis=1, keepdims=True)
                    mat = np.divide(mat, norms, out=np.zeros_like(mat), where=norms > 0)
                for i, v in zip(idx, mat.astype(np.float32)):
                    vectors[i] = v.tolist()
            out = pdf.copy()
            out[out_col] = pd.Series(vectors, dtype=object)
            yield out

    return df.mapInPandas(run, schema)
