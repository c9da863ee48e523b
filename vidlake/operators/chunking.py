"""Splitting documents into overlapping chunks.

``chunk_fixed`` is native Spark: the text is cut into strides once, and a chunk
joins the strides that it covers.  ``chunk_by_separators`` ends and begins
chunks at blank lines, line ends or spaces; it runs per document in
``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SEPARATORS = ("\n\n", "\n", " ")


def chunk_fixed(df: DataFrame, keys: Sequence[str], text: str = "text", size: int = 2000,
                overlap: int = 400) -> DataFrame:
    """Fixed-stride chunks: chunk k starts at k·(size − overlap) and exists when k = 0 or
    start + overlap < length; empty texts give none.  Lengths count code points."""
    stride = size - overlap
    n = F.char_length(text)
    count = F.greatest(F.lit(1), F.ceil((n - F.lit(overlap)) / F.lit(stride)).cast("int"))
    strides = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{stride}}}"), F.lit(0))
    rows = df.filter(F.col(text).isNotNull() & (n > 0)).select(*keys, strides.alias("_s"), count.alias("_n")).select(
        *keys, "_s", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("chunk_no"))
    covered = F.array_join(F.slice("_s", F.col("chunk_no") + 1, -(-size // stride)), "")
    return rows.select(*keys, F.col("chunk_no").cast("int"), (F.col("chunk_no") * stride).cast("int").alias("start"),
                       F.substring(covered, 1, size).alias("text"))


def _break(text: str, separators: Sequence[str], low: int, high: int, last: bool) -> int | None:
    """A position from ``low`` to ``high`` right after the coarsest separator that has one there."""
    for sep in separators:
        n = len(sep)
        found = text.rfind(sep, max(low - n, 0), high) if last else text.find(sep, max(low - n, 0), high)
        if found >= 0:
            return found + n
    return None


def split_text(text: str, size: int = 2000, overlap: int = 400,
               separators: Sequence[str] = DEFAULT_SEPARATORS) -> list[tuple[int, str]]:
    """Start and text of each chunk, in one pass over the positions.

    A chunk ends at the last break that fits, of the coarsest separator there
    is, and the next one starts at the first such break inside the overlap.
    Chunks are stripped; what is empty then is left out.
    """
    found, start = [], 0
    while True:
        end = len(text)
        if end - start > size:
            end = _break(text, separators, start + overlap + 1, start + size, last=True) or start + size
        chunk = text[start:end]
        stripped = chunk.strip()
        if stripped:
            found.append((start + len(chunk) - len(chunk.lstrip()), stripped))
        if end == len(text) and end - start <= size:
            return found
        following = _break(text, separators, end - overlap, end - 1, last=False)
        start = end - overlap if following is None else following


def chunk_by_separators(df: DataFrame, keys: Sequence[str], text: str = "text", size: int = 2000,
                        overlap: int = 400, separators: Sequence[str] = DEFAULT_SEPARATORS) -> DataFrame:
    """Separator-aware chunks per document: keys, chunk_no (0-based), start (code points) and text."""
    keys = list(keys)
    fields = [f for f in df.select(*keys).schema.fields]
    schema = T.StructType(fields + [T.StructField("chunk_no", T.IntegerType()), T.StructField("start", T.IntegerType()),
                                    T.StructField("text", T.StringType())])

    def run(batches):
        for pdf in batches:
            out = {k: [] for k in keys}
            out["chunk_no"], out["start"], out["text"] = [], [], []
            for row in pdf.itertuples(index=False):
                value = getattr(row, text)
                if not isinstance(value, str) or not value:
                    continue
                for i, (start, chunk) in enumerate(split_text(value, size, overlap, separators)):
                    for k in keys:
                        out[k].append(getattr(row, k))
                    out["chunk_no"].append(i)
                    out["start"].append(start)
                    out["text"].append(chunk)
            frame = pd.DataFrame(out)
            frame = frame.astype({"chunk_no": "int32", "start": "int32"})
            yield frame

    return df.select(*keys, text).mapInPandas(run, schema)
