"""Exact Jaccard join of documents on word n-grams, by signature trees.

Documents that can be similar are first brought together: a document's n-grams,
put in the order of their hashes and cut at about every fourth one, form small
groups, and two similar documents have such a group in common.  Within each
set of documents connected that way, a tree decides who is really similar.  Its
nodes hold the combined n-gram bitmaps and the size range of the documents
below, and two nodes are compared further only if their bitmaps leave room for
a sufficient overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.blocks import bound_batches, keep, mix, run_starts, slices, small, text_bytes, unused
from vidlake.llm.components import components
from vidlake.sources.tables import read_table

#: Similar documents have this many groups in common on average, or more; none at all is then out of reach of chance.
EXPECTED_GROUPS = 20
#: Documents, and n-grams of theirs, compared in one task; larger sets of connected documents are compared slice by slice.
SLICE_DOCS, SLICE_NGRAMS = 3000, 4_000_000
#: Bytes that the bitmaps of one task's documents take at most.
BITMAP_BYTES = 64 << 20
#: Text whose groups go to one task at least, when there are more such tasks than shuffle partitions.
BUCKET_BYTES = 256 << 20
LEAF = 8

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BYTE = mix(_LOWER + np.uint64(0x9E3779B97F4A7C15))
_POWER = np.cumprod(np.full(1 << 12, 0x100000001B3, np.uint64))


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, one without words none."""
    gap = np.ones(len(raw) + 1, bool)
    gap[:-1] = _SPACE[raw]
    start = ~gap[:-1]
    start[1:] &= gap[:-2] | np.isin(np.arange(1, len(raw)), offsets)
    first = np.flatnonzero(start)
    if not len(first):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    which = np.cumsum(start) - 1
    inside = np.flatnonzero(~gap[:-1])
    place = inside - first[which[inside]]
    value = _BYTE[raw[inside]] * _POWER[place % len(_POWER)] + mix((place // len(_POWER)).astype(np.uint64))
    words = mix(np.add.reduceat(value, np.searchsorted(inside, first)))
    bounds = np.searchsorted(first, offsets)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        n = min(size, b - a)
        if not n:
            found.append(np.zeros(0, np.uint64))
            continue
        h = np.full(b - a - n + 1, n, np.uint64)
        for k in range(n):
            h = mix(h * np.uint64(0x100000001B3) + words[a + k:b - n + 1 + k])
        found.append(np.unique(h))
    return found


def column_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """``shingle_sets`` of a text column, a bounded block of text at a time."""
    raw, offsets = text_bytes(texts)
    return [s for a, b in slices(offsets, 1 << 20)
            for s in shingle_sets(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)]


def groups(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of the groups of a set: runs in hash order that end before every ``every``-th n-gram or so.

    A run survives in a similar set if none of it, nor the n-gram after it,
    differs.  Only runs of ``least`` n-grams or more count, since sets with a
    few lines in common would share shorter ones.  Sets with few n-grams are put
    in several orders, which keeps the expected number of common runs.
    """
    every, least = (4, 4) if similarity >= 0.85 else (3, 3)
    if len(shingles) * (1 / similarity - 1) < 1 - 1e-9:
        return np.zeros(0, np.uint64)  # similar sets are equal sets
    cut, same = 1 / every, (1 - 1 / every) * similarity
    common = len(shingles) * (cut * similarity) ** 2 * same ** (least - 1) / (1 - same)
    orders = np.arange(ceil(EXPECTED_GROUPS / common), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B9)
    h = np.sort(mix(shingles + orders), axis=1)
    starts = h % np.uint64(every) == 0
    starts[:, 0] = True
    starts, h = np.flatnonzero(starts), h.ravel()
    sizes = np.diff(np.append(starts, len(h)))
    return mix(np.add.reduceat(mix(h + np.uint64(1)), starts) + sizes.astype(np.uint64))[sizes >= least]


def _digests(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per document: size of its set, two hashes of the set, and its groups."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = column_sets(b.column(1), size)
            whole = [[int(mix(s + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for k in (3, 5)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(w, pa.int64()) for w in whole),
                 pa.array([groups(s, similarity).tobytes() for s in sets], pa.binary())], ["doc_id", "n", "s1", "s2", "groups"])

    return docs.mapInArrow(rows, "doc_id long, n long, s1 long, s2 long, groups binary")


def _candidates(digests: DataFrame, buckets: int) -> DataFrame:
    """Links from every document to the smallest one that shares a group with it."""
    def stars(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of equal hashes only the smallest document goes on; the others are linked to it here."""
        order = np.lexsort((doc, h))
        h, doc = h[order], doc[order]
        starts = run_starts(h)
        least = np.repeat(doc[starts], np.diff(np.append(starts, len(h))))
        far = least != doc
        return h[starts], doc[starts], np.unique(np.stack([doc[far], least[far]], 1), axis=0)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = [np.frombuffer(g, np.uint64) for g in b.column(1).to_pylist()]
            if not sum(map(len, own)):
                continue
            h, doc, links = stars(np.concatenate(own), np.repeat(b.column(0).to_numpy(), [len(g) for g in own]))
            bucket = (h >> np.uint64(40)).astype(np.int64) * buckets >> 24
            starts = run_starts(bucket)
            ends = np.append(starts[1:], len(h))
            narrow = doc.astype(np.int32) if -2 ** 31 <= doc.min() and doc.max() < 2 ** 31 else doc
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts], pa.int64()), pa.array([h[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()),
                 pa.array([narrow[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()),
                 pa.array([links.tobytes(), *[b""] * (len(starts) - 1)], pa.binary())], ["bucket", "h", "doc", "links"])

    def meet(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in table["h"].to_pylist()]
        docs = [np.frombuffer(x, np.int32 if len(x) == 4 * len(h) else np.int64).astype(np.int64)
                for x, h in zip(table["doc"].to_pylist(), hashes)]
        known = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in table["links"].to_pylist()]
        links = np.unique(np.concatenate([*known, stars(np.concatenate(hashes), np.concatenate(docs))[2]]), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return (digests.select("doc_id", "groups").mapInArrow(scatter, "bucket long, h binary, doc binary, links binary")
            .groupBy("bucket").applyInArrow(meet, "a long, b long"))


class SignatureTree:
    """Sets in order of size, and above them nodes with combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], similarity: float):
        self.similarity = similarity
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.order, self.sets = order, [sets[i] for i in order]
        bits = 1 << max(6, min(int(len(self.sets[-1]) * 16 - 1).bit_length(), (8 * BITMAP_BYTES // len(sets)).bit_length() - 1))
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for i, s in enumerate(self.sets):
            at = (s % np.uint64(bits)).astype(np.int64)
            np.bitwise_or.at(maps[i], at >> 3, (1 << (at & 7)).astype(np.uint8))
        size = np.array([len(s) for s in self.sets])
        # N-grams that share a bit with another one of their set can't be told from the bitmap.
        hidden = size - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, size, size, hidden)]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(maps), LEAF)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))
        self.root = np.arange(len(sets))

    def _possible(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Which ``others`` could hold a set similar to one below ``a``."""
        maps, least, most, hidden = self.levels[level]
        t = self.similarity
        overlap = np.bitwise_count(maps[a] & maps[others]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[others])
        overlap = np.minimum(overlap, np.minimum(most[a], most[others]))
        return (overlap * (1 + t) >= t * (least[a] + least[others]) - 1e-6) & (most[a] >= t * least[others] - 1e-6)

    def _connected(self, level: int, a: int, b: int) -> bool:
        width = LEAF ** level
        own, other = self.root[a * width:(a + 1) * width], self.root[b * width:(b + 1) * width]
        return bool((own == own[0]).all() and (other == own[0]).all())

    def links(self, enough) -> Iterator[tuple[int, int]]:
        """Links that connect all similar sets; pairs already connected are not looked at."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if (a != b or level) and self._connected(level, a, b):
                continue
            if level:
                n = len(self.levels[level - 1][0])
                for x in range(a * LEAF, min((a + 1) * LEAF, n)):
                    others = np.arange(max(b * LEAF, x), min((b + 1) * LEAF, n))
                    stack += [(level - 1, x, int(y)) for y in others[self._possible(level - 1, x, others)] if level > 1 or x != y]
            elif a != b:
                both = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
                if enough(both, len(self.sets[a]) + len(self.sets[b]) - both):
                    self.root[self.root == self.root[b]] = self.root[a]
                    yield self.order[a], self.order[b]


def near_copies(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Size of every document's n-gram set, and the component that its similar documents form.

    Two documents of ``docs`` (doc_id, text) are linked if their sets of word
    ``size``-grams have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest id that links reach.  Words are what lies
    between ASCII white space, with A-Z lower-cased.

    Null texts and texts without words have an empty set and no links.  Rows
    with the same id count as one document when links are followed; rows without
    an id are never linked and have no component.  Other columns are ignored.
    """
    similarity = percent / 100
    bound_batches(spark, 4 << 20)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = keep(spark, _digests(docs, size, similarity), "ngram-digests")
    named = digests.filter("doc_id is not null and n > 0")
    first = named.groupBy("s1", "s2", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("count")).filter("count > 1")
    twins = keep(spark, named.select("doc_id", "n", "s1", "s2").join(first, ["s1", "s2", "n"])
                 .filter("doc_id <> first").select("doc_id", "first").distinct(), "equal-sets")
    alone = named.join(small(twins.select("doc_id")), "doc_id", "left_anti")
    text = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = _candidates(alone, max(1, text // BUCKET_BYTES, min(partitions, text >> 20)))

    reached = components(spark, links)
    members = reached.union(reached.select("root", "root").distinct())
    lengths = named.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n").alias("n"))
    sizes = members.join(lengths, "node").groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / SLICE_DOCS, F.sum("n") / SLICE_NGRAMS)).alias("slices"))
    # Each pair of slices meets in one task; nearly always there is one slice.
    placed = keep(spark, members.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), "slices")).select(
        F.col("node").alias("doc_id"), "root",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1),
                              lambda i: F.struct(F.least(i, "own").alias("x"), F.greatest(i, "own").alias("y")))).alias("pair"))
        .select("doc_id", "root", "pair.x", "pair.y"), "compared-documents")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        tree = SignatureTree(column_sets(table["text"], size), similarity)
        found = list(tree.links(lambda both, union: 100 * both >= percent * union))
        return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()), "b": pa.array([ids[b] for _, b in found], pa.int64())})

    similar = (docs.join(small(placed), "doc_id").select("doc_id", "text", "root", "x", "y")
               .groupBy("root", "x", "y").applyInArrow(compare, "a long, b long"))
    final = components(spark, similar.union(twins)).select(F.col("node").alias("doc_id"), "root")
    return digests.select("doc_id", F.col("n").alias("n_shingles")).join(final, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every component, the one with the smallest id.

    Rows that share an id, or have none, are told apart by their texts, and then
    a hash of both stands for the id.  Of rows equal in id and text one stays.
    """
    unclear = keep(spark, docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select("doc_id"), "repeated-ids")
    row, repeated, other = unused(docs, "_row", "_repeated", "_other")
    if unclear.isEmpty():
        named = docs.withColumn(row, F.col("doc_id").cast("long"))
    else:
        marked = docs.join(small(unclear.select(F.col("doc_id").alias(other), F.lit(True).alias(repeated))),
                           F.col("doc_id").eqNullSafe(F.col(other)), "left").drop(other)
        named = marked.withColumn(row, F.when(F.col(repeated), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id").cast("long")))
        named = named.filter(F.col(repeated).isNull()).union(named.filter(repeated).dropDuplicates([row]))
    found = near_copies(spark, named.select(F.col(row).alias("doc_id"), "text"), size, percent)
    gone = keep(spark, found.filter("component_id <> doc_id").select(F.col("doc_id").alias(row)).distinct(), "near-copies")
    return named.join(small(gone), row, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the whole ``documents`` table at three-word n-grams and a similarity of 90 percent."""
    return near_copies(spark, read_table(spark, tables_dir, "documents"), size=3, percent=90)
