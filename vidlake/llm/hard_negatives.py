"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are integer inner products.  Most of them are never worked out: every
vector is rotated and keeps one bit per dimension, together with how well those
bits point along it (its alignment).  Counting equal bits estimates a score, and
by the Cauchy-Schwarz inequality what the bits leave out can change it by no more
than the two residuals allow.  This gives an interval that always holds the true
score, so only rows whose interval reaches into the wanted range are scored.

Anchors and rows are dealt into blocks, and each pair of blocks meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.blocks import keep
from vidlake.llm.integer_vectors import matrix, scaled, usable

ANCHOR_BLOCK, ROW_BLOCK = 4096, 65536
#: Smaller tables are dealt to all cores in blocks of at least so many rows.
LEAST_BLOCK = 2048
#: Bits of an anchor's components when it is compared with one-bit codes.
ANCHOR_BITS = 6
#: Rows scored first, best prospects first; every further step takes twice as many.
STEP = 256
#: Share of the lengths' product by which rounding may move a bound.
SLACK = 1e-7


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random rotation into the next multiple of 64 dimensions; the same in every task."""
    size = max(64, -(-width // 64) * 64)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0][:width]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of 64-bit words, lengths, and cosines between vectors and the directions of their codes."""
    turned = vectors.astype(float) @ turn
    length = np.sqrt((turned ** 2).sum(1))
    along = np.abs(turned).sum(1) / (np.maximum(length, 1e-300) * math.sqrt(turned.shape[1]))
    return _packed(turned >= 0), length, np.minimum(along, 1)


def intervals(anchor: np.ndarray, turn: np.ndarray, codes: np.ndarray, length: np.ndarray,
              along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that hold the inner product of ``anchor`` with every encoded vector."""
    turned = anchor.astype(float) @ turn
    size, square = len(turned), float(turned @ turned)
    low = turned.min()
    unit = max((turned.max() - low) / (2 ** ANCHOR_BITS - 1), 1e-300)
    levels = np.rint((turned - low) / unit).astype(np.int64)
    lost = math.sqrt(((turned - low - unit * levels) ** 2).sum())
    weighted = np.zeros(len(codes), np.int64)
    for bit in range(ANCHOR_BITS):
        plane = _packed((levels >> bit & 1).astype(bool)[None])
        weighted += np.bitwise_count(codes & plane).sum(1, dtype=np.int64) << bit
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    # The anchor's share along each code's direction, which is off by `lost` at most.
    share = (low * (2 * ones - size) + unit * (2 * weighted - levels.sum())) / math.sqrt(size)
    across = np.sqrt(np.maximum(square - np.maximum(np.abs(share) - lost, 0) ** 2, 0))
    middle = length * along * share
    off = length * (along * lost + across * np.sqrt(1 - along ** 2)) + SLACK * (1 + length * math.sqrt(square))
    return middle - off, middle + off


class Scores:
    """The inner products of one anchor with a block of rows, worked out where they are asked for."""

    def __init__(self, anchor: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.anchor, self.rows, self.low, self.high = anchor, rows, low, high
        self.known, self.value = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
        self.order = np.argsort(-high)

    def best(self, among: np.ndarray, k: int, least: float = -np.inf, most: float = np.inf) -> np.ndarray:
        """The ``k`` best row numbers marked in ``among`` with scores from ``least`` to ``most``; ties to the smaller number."""
        among = self.order[(among & (self.high >= least) & (self.low <= most))[self.order]]
        found, at, step = among[:0], 0, STEP
        while at < len(among) and (len(found) < k or self.high[among[at]] >= self.value[found[-1]]):
            part = among[at:at + step]
            new = part[~self.known[part]]
            self.value[new], self.known[new] = self.rows[new] @ self.anchor, True
            found = np.concatenate([found, part[(self.value[part] >= least) & (self.value[part] <= most)]])
            found = found[np.lexsort((found, -self.value[found]))][:k]
            at, step = at + step, 2 * step
        return found


def _encoded(rows: DataFrame, width: int) -> DataFrame:
    """Rows with their codes, lengths and alignments."""
    schema = f"{', '.join(f'{c} {t}' for c, t in rows.dtypes)}, code binary, length double, along double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            codes, length, along = encode(matrix(batch["vector"], width), turn)
            code = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(length), pa.array(along)],
                                             names=[*batch.schema.names, "code", "length", "along"])

    return rows.mapInArrow(add, schema)


class _Block:
    """One block of rows inside a task, in the order of their ids; of rows with one id, the first by label and vector."""

    def __init__(self, table: pa.Table, width: int):
        vectors, ids, labels = matrix(table["vector"], width), table["vec_id"].to_numpy(), table["label"].to_numpy()
        order = np.argsort(ids)
        if (np.diff(ids[order]) == 0).any():
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.append(True, np.diff(ids[order]) != 0)]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.rows = table.take(pa.array(order))

    def encoded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(self.rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        return codes, self.rows["length"].to_numpy(), self.rows["along"].to_numpy()


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], work, schema: str) -> DataFrame:
    """Let every block of anchors meet every block of rows; ``work`` gets both as Arrow tables."""
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = anchors.select("*", own[0].alias("x"), every[1].alias("y"))
    right = rows.select("*", every[0].alias("x"), own[1].alias("y"))
    return left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(work, schema)


def _first(found: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), tie)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """The best rows of another label whose score lies between ``least`` and ``most`` percent of a positive's.

    ``rows`` has vec_id, label and vector (whole numbers); ``is_anchor`` marks
    anchors by these columns.  An anchor's positives are its ``positives``
    highest-scoring other rows of the same label.  For each, the ``negatives``
    highest-scoring rows of other labels within the range come back: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.  Ties go to
    the smaller vec_id.

    Rows with a null id, label or vector take no part.  Repeated ids count once,
    by the smallest label and then the smallest vector.  Shorter vectors count as
    ending in zeros.  An anchor without positives, or a positive without
    negatives in its range, has no rows.  Other columns are ignored.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector").dropna()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    encoded = keep(spark, _encoded(rows, width), "one-bit-codes")
    anchors = encoded.filter(is_anchor).select("vec_id", "label", "vector").toDF("vec_id", "label", "vector")
    counts = encoded.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors")).first()
    cores = spark.sparkContext.defaultParallelism
    blocks = (max(1, -(-counts["anchors"] // ANCHOR_BLOCK)),
              max(1, -(-counts["n"] // ROW_BLOCK), min(cores, counts["n"] // LEAST_BLOCK)))

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            turn, anchor, block = rotation(width), _Block(left, width), _Block(right, width)
            codes = block.encoded()
            for label in np.unique(anchor.labels):
                own = np.flatnonzero(block.labels == label)
                part, vectors = [c[own] for c in codes], block.vectors[own]
                for i in np.flatnonzero(anchor.labels == label):
                    scores = Scores(anchor.vectors[i], vectors, *intervals(anchor.vectors[i], turn, *part))
                    best = scores.best(block.ids[own] != anchor.ids[i], positives)
                    found += zip([anchor.ids[i]] * len(best), block.ids[own[best]], scores.value[best])
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            turn, anchor, block = rotation(width), _Block(left, width), _Block(right, width)
            codes = block.encoded()
            for i, near in enumerate(anchor.rows["positives"].to_pylist()):
                scores = Scores(anchor.vectors[i], block.vectors, *intervals(anchor.vectors[i], turn, *codes))
                others = (block.labels != anchor.labels[i]) & (block.ids != anchor.ids[i])
                for positive in near:
                    score = positive["positive_score"]
                    best = scores.best(others, negatives, -(-least * score // 100), most * score // 100)
                    found += zip([anchor.ids[i]] * len(best), [positive["positive_id"]] * len(best), [score] * len(best),
                                 block.ids[best], scores.value[best])
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = _first(_meet(anchors, encoded, blocks, same_label, "anchor_id long, positive_id long, positive_score long"),
                  ["anchor_id"], "positive_score", "positive_id", positives)
    near = keep(spark, near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    found = _meet(anchors.join(near, "vec_id"), encoded, blocks, other_labels,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [()] * len(names)
    return pa.table([pa.array(np.array(c, np.int64)) for c in columns], names)


def mine(spark: SparkSession, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of labelled ``embeddings`` (vec_id, label, embedding), scored in steps of 1/256.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    rows = embeddings.filter(usable("embedding")).select("vec_id", "label", scaled("embedding", 256).alias("vector"))
    return hard_negatives(spark, rows, is_anchor)
