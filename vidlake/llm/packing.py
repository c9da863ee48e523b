"""Harmonic packing of tokenized documents into training sequences.

Lengths between a (k+1)-th and a k-th of the sequence length form class k, and a
sequence of that class takes k documents, all whole.  What room they leave is
filled with the start of the next document, whose rest then goes to the class of
its own length.  So there is no padding, about one document per sequence is cut,
and tasks fill theirs independently: nothing is shuffled and no worker waits for
another.  Documents longer than a sequence fill whole ones first.  What a task
has left over at its end is laid out in a row and cut into whole sequences and
at last into sequences whose lengths are powers of two, which need no padding
either.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vidlake.llm.blocks import bound_batches
from vidlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")

#: How the tokenizer's vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unbroken runs that the fast encoder can't take; such texts go through the slower one.
LONG_RUN = re.compile(r"\s{2000}|\S{5000}")


class Encoder:
    """Token ids of texts under a byte-level BPE file of the ``tokenizers`` library.

    ``tiktoken`` merges the same vocabulary about five times faster with equal
    ids, so it does the ordinary texts.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> list[int]:
        if LONG_RUN.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


class Piece(NamedTuple):
    """Token ids of a document from ``start`` on, not placed yet."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Bins:
    """Lays pieces into sequences; ``add`` and ``rest`` give the rows of every sequence that they finish."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        #: A sequence that has all its documents but still has room.
        self.short: list[Piece] = []
        self.room = 0

    def _lay(self, pieces: list[Piece]) -> Iterator[tuple]:
        at = 0
        for p in pieces:
            yield p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, self.next_id, at
            at += len(p.ids)
        self.next_id += 1

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Take a document's tokens."""
        while len(piece.ids) >= self.capacity:
            whole, piece = piece.split(self.capacity)
            yield from self._lay([whole])
        if self.room and len(piece.ids):
            part, piece = piece.split(self.room)
            self.short.append(part)
            self.room -= len(part.ids)
            if not self.room:
                yield from self._lay(self.short)
        if len(piece.ids):
            count = self.capacity // len(piece.ids)
            held = self.waiting[count]
            held.append(piece._replace(ids=piece.ids.copy()))  # so that the rest of a long document is freed
            if len(held) == count:  # no other sequence has room now, or the piece would have gone there
                del self.waiting[count]
                self.short, self.room = held, self.capacity - sum(len(p.ids) for p in held)
                if not self.room:
                    yield from self._lay(held)

    def rest(self) -> Iterator[tuple]:
        """Lay out all that is left, cut into whole sequences and then into powers of two."""
        left = [p for held in (self.short if self.room else [], *self.waiting.values()) for p in held]
        tokens = sum(len(p.ids) for p in left)
        left.reverse()
        while tokens:
            size = room = min(self.capacity, 1 << tokens.bit_length() - 1)
            laid = []
            while room:
                part, more = left.pop().split(room)
                laid.append(part)
                room -= len(part.ids)
                if len(more.ids):
                    left.append(more)
            yield from self._lay(laid)
            tokens -= size


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    ``capacity`` is a power of two and ``tokenizer`` a file that executors can
    read.  One row per piece: where it starts in its document, its length, the
    CRC-32 of its ids as little-endian 32-bit integers, the document's token
    count, and its place in a sequence.  Every document ends with ``end_id``.

    A null text counts as empty and gives that one token.  Null and repeated
    ``doc_id`` are kept as they are: each row is packed on its own.  Empty
    tables give no rows.  Other columns are ignored.
    """
    if capacity & (capacity - 1) or capacity < 1:
        raise ValueError("capacity must be a power of two")
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*out) if out else [()] * len(names)
            made = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
            out.clear()
            return made

        for b in batches:
            for doc_id, text in zip(b.column(0), b.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                out.extend(bins.add(Piece(doc_id.as_py(), 0, ids, len(ids))))
                if len(out) > 50_000:
                    yield batch()
        out.extend(bins.rest())
        yield batch()

    bound_batches(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, PIECES)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; the tokenizer defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), path)
