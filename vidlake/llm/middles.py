"""Fill-in-the-middle training texts: a document's middle moves to its end, behind marks.

A model that reads ``<P>before<S>after<M>middle`` learns to write what is missing
between two pieces.  Where a text is cut and which form it takes follows from a
hash of its id alone, so every run and every partitioning gives the same texts.

The rearranging works on whole Arrow batches: texts become lists of characters,
the flattened characters are told apart by their place in their text, and each
part's characters are put together again as one string per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.blocks import slices, text_bytes
from vidlake.sources.tables import read_table

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def _characters(raw: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """One list of characters per text; the characters share the texts' bytes."""
    starts = np.flatnonzero((raw & 0xC0) != 0x80)
    ends = np.append(starts, len(raw)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw)))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), units)


def _joined(units: pa.Array, parents: pa.Array, role: pa.Array, texts: int) -> pa.Array:
    """The units of one role as one string per text."""
    counts = np.bincount(pc.filter(parents, role).to_numpy(), minlength=texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, role)), "")


def _rearranged(text: pa.Array, lists: pa.ListArray, draws: Sequence[pa.Array], marks: Sequence[str], percent: int,
                suffix_first: int) -> list[pa.Array]:
    """Length, form, lengths of prefix and middle, and output of every text."""
    n = pc.list_value_length(lists).cast(pa.int64())
    ends = [pa.array(h.to_numpy() % (n.to_numpy() + 1)) for h in draws[:2]]
    first, last = pc.min_element_wise(*ends), pc.max_element_wise(*ends)
    marked = pc.or_(pc.or_(*(pc.match_substring(text, m) for m in marks[:2])), pc.match_substring(text, marks[2]))
    shares = [pa.array(h.to_numpy() % 100) for h in draws[2:]]
    plain = pc.or_(pc.or_(pc.equal(n, 0), marked), pc.greater_equal(shares[0], percent))
    form = pc.if_else(plain, "plain", pc.if_else(pc.less(shares[1], suffix_first), "spm", "psm"))

    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    place = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets.cast(pa.int64()), parents))
    before, behind = pc.less(place, pc.take(first, parents)), pc.greater_equal(place, pc.take(last, parents))
    middle = pc.invert(pc.or_(before, behind))
    p, s, m = (_joined(units, parents, role, len(n)) for role in (before, behind, middle))
    psm = pc.binary_join_element_wise(marks[0], p, marks[1], s, marks[2], m, "")
    spm = pc.binary_join_element_wise(marks[1], s, marks[0], p, marks[2], m, "")
    output = pc.if_else(plain, text, pc.if_else(pc.equal(form, "spm"), spm, psm))
    none = pa.scalar(None, pa.int64())
    return [n, form, pc.if_else(plain, none, first), pc.if_else(plain, none, pc.subtract(last, first)), output]


def fill_in_middle(docs: DataFrame, *, seed: str = "1", percent: int = 90, suffix_first: int = 20,
                   marks: Sequence[str] = MARKS) -> DataFrame:
    """``docs`` (doc_id, text) rearranged for learning to fill gaps: one row per input row.

    ``percent`` of the texts are cut at two places and put together as ``psm``
    (prefix, suffix, middle) or, ``suffix_first`` percent of these, as ``spm``
    (suffix, prefix, middle), each part behind its mark.  The others stay
    ``plain``, as do empty texts and texts that contain a mark.

    Returns doc_id, text, n (characters), form, prefix_chars and middle_chars
    (null if plain) and output.  Places and form come from SHA-256 of
    ``<seed>:<doc_id>``; rows with equal ids draw alike, and a null id draws like
    an empty one.  A null text counts as empty.  Other columns are ignored.
    """
    if len(set(marks)) != 3 or not all(re.fullmatch("<[^<>]+>", m) for m in marks):
        raise ValueError("marks must be three different names in angle brackets")  # such marks never overlap
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    schema = rows.select("doc_id", "text", F.lit(0).cast("long").alias("n"), F.lit("").alias("form"),
                         F.lit(None).cast("long").alias("prefix_chars"), F.lit(None).cast("long").alias("middle_chars"),
                         F.lit("").alias("output")).schema

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets):
                part = batch.slice(a, b - a)
                lists = _characters(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                text = part["text"].cast(pa.string())
                found = _rearranged(text, lists, [part[f"h{i}"] for i in range(1, 5)], marks, percent, suffix_first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], text, *found], names=schema.names)

    return rows.mapInArrow(rearrange, schema)


def restored(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``, exactly."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange the whole ``documents`` table, with digests of the output and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
