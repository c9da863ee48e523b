"""Nearest-neighbour search of a table of queries against a vector corpus.

Exact search sends the queries to the corpus where they fit one block of checked
size: every task scores the vectors that it reads and keeps the best ``k`` per
query, and only these are shuffled.  More queries make it a block product: queries
and corpus are dealt into blocks, and each pair of blocks meets in one task, which
holds the queries while the corpus rows pass by in batches.
Scores come from matrix products.  Candidates near a query's k-th score are rescored
with sums in index order, so results don't depend on how rows were dealt.

Approximate search clusters the corpus into lists once (``build_index``) and
then searches the lists whose centres are nearest to a query (``search_index``).
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.vector import l2_norm, l2_normalize

# Rows of a block at most on average; smaller corpora are still dealt to all cores, in blocks of LEAST_ROWS.
BLOCK_ROWS = 16384
LEAST_ROWS = 1024
# Queries of at most BLOCK_ROWS rows and so many bytes are sent to the corpus.
SENT_BYTES = 64 << 20
# What a task holds at a time besides the vectors it was given: corpus rows and queries as doubles, scores,
# pairs scored once more, and the best pairs of all its queries.
ROWS_IN_MEMORY = 1024
SCORES_IN_MEMORY = 1 << 19
PAIRS_IN_MEMORY = 1 << 11
FOUND_IN_MEMORY = 1 << 19
# Matrix products differ from sums in index order by far less than this.
FAST_SCORE_MARGIN = 1e-9
# Clustering ends when no centre turns by more than this cosine distance, or after so many steps.
RESTING = 1e-6
MOST_STEPS = 100


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Each row summed strictly in index order; matrix libraries choose summation orders by shape,
    which changes the last bits and can flip exact ties."""
    return np.cumsum(x, axis=1)[:, -1] if x.shape[1] else np.zeros(len(x))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks().flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, table["_dim"][0].as_py())


def _slices(table: pa.Table) -> Iterator[pa.Table]:
    return (table.slice(at, ROWS_IN_MEMORY) for at in range(0, table.num_rows, ROWS_IN_MEMORY))


class _Best:
    """The best ``k`` corpus rows so far for every row of the table ``queries``.

    Only pairs that may still be among them are kept, so memory doesn't grow with the corpus.
    """

    def __init__(self, queries: pa.Table, k: int, cosine: bool, tie: str | None):
        self.queries, self.k, self.cosine, self.names = queries, k, cosine, [*([tie] if tie else []), "_cid"]
        self.order = [("_row", "ascending"), ("score", "descending" if cosine else "ascending"), *((c, "ascending") for c in self.names)]
        self.bar = np.full(queries.num_rows, np.inf)  # what a pair must reach, as ``_best_pairs`` scores it
        self.found, self.new = None, []

    def meet(self, corpus: pa.Table, rows: np.ndarray | None = None) -> None:
        """Score some corpus rows of one length with the queries of these row numbers, or with all."""
        corpus = corpus.select([*self.names, "_vec", "_dim"]).sort_by([(c, "ascending") for c in self.names])
        c = _matrix(corpus, "_vec")
        # Equal vectors score equally, so of each only the first k can be among the best.
        first = pd.Series([v.tobytes() for v in c])
        kept = np.flatnonzero(first.groupby(first).cumcount().to_numpy() < self.k)
        c = c[kept]
        vectors = self.queries.select(["_qvec", "_dim"])
        for at in range(0, vectors.num_rows if rows is None else len(rows), ROWS_IN_MEMORY):
            if rows is None:
                own = vectors.slice(at, ROWS_IN_MEMORY)
                some = np.arange(at, at + own.num_rows)
            else:
                some = rows[at:at + ROWS_IN_MEMORY]
                own = vectors.take(pa.array(some))
            q = _matrix(own, "_qvec")
            i, j, score = _best_pairs(q, c, self.k, self.cosine, self.bar[some])
            if len(i):
                columns = [corpus[x].take(pa.array(kept[j])) for x in self.names]
                self.new.append(pa.table([pa.array(some[i]), pa.array(score), *columns], ["_row", "score", *self.names]))
        if sum(t.num_rows for t in self.new) > (0 if self.found is None else self.found.num_rows):
            self._settle()

    def _settle(self) -> None:
        found = pa.concat_tables(self.new if self.found is None else [self.found, *self.new]).sort_by(self.order)
        row = found["_row"].to_numpy()
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.found, self.new = found.take(pa.array(np.flatnonzero(place < self.k))), []
        last = place == self.k - 1
        score = found["score"].to_numpy()[last]
        self.bar[row[last]] = -score if self.cosine else score * score

    def rows(self, keys: Sequence[str], corpus: pa.Table) -> pa.Table:
        """The best pairs: the queries' ``keys``, corpus id, tie column and score, in the types of ``corpus``."""
        if self.new:
            self._settle()
        found = self.found
        if found is None:
            found = corpus.select(self.names).slice(0, 0).append_column("_row", pa.array([], pa.int64())).append_column(
                "score", pa.array([], pa.float64()))
        own = self.queries.select(keys).take(found["_row"])
        names = ["_cid", *self.names[:-1], "score"]
        return pa.table([*own.columns, *(found[c] for c in names)], [*keys, *names])


def _cell_search(keys: Sequence[str], k: int, cosine: bool, tie: str | None):
    """The best ``k`` rows of one corpus block, a table or several that arrive one by one, for every query of one query block."""
    def pick(queries: pa.Table, corpus: pa.Table | Iterable[pa.Table]) -> pa.Table:
        best = _Best(queries, k, cosine, tie)
        for table in [corpus] if isinstance(corpus, pa.Table) else corpus:
            for some in _slices(table) if queries.num_rows else ():
                best.meet(some)
        return best.rows(keys, table)

    return pick


def _runs(batches: Iterable[pa.RecordBatch], by: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows of a batch that agree in the columns ``by``, with their values there."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = [table[c].to_numpy() for c in by]
        new = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
        starts = [0, *(np.flatnonzero(new) + 1)] if table.num_rows else []
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            yield tuple(v[start] for v in values), table.slice(start, end - start)


def _block_search(keys: Sequence[str], by: Sequence[str], k: int, cosine: bool, tie: str | None):
    """``_cell_search`` for rows sorted by the columns ``by`` of a pair of blocks, its queries (``_asks``) before its corpus rows.

    Only the queries are held; corpus rows are let go batch by batch.
    """
    pick = _cell_search(keys, k, cosine, tie)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell in groupby(_runs(batches, [*by, "_asks"]), lambda run: run[0][:-1]):
            queries = None
            for (*_, asks), runs in groupby(cell, lambda run: run[0]):
                tables = (table for _, table in runs)
                if asks:
                    queries = pa.concat_tables(table.select([*keys, "_qvec", "_dim"]) for table in tables)
                elif queries is not None:
                    yield from pick(queries, tables).to_batches(max_chunksize=BLOCK_ROWS)

    return search


def _scan_search(sent, keys: Sequence[str], by: list[str], k: int, cosine: bool, tie: str | None):
    """The best ``k`` rows that a task reads for every query of the broadcast table ``sent``.

    Queries may have an array ``_among``, of which a row's own ``_among`` must be an element.
    """
    def groups(table: pa.Table) -> dict:
        """Row numbers by the columns that must agree."""
        return table.select(by).to_pandas().groupby(by, sort=False).indices

    def asked(queries: pa.Table) -> dict:
        if "_among" not in by:
            return groups(queries)
        among = queries["_among"].combine_chunks()
        rows = pc.list_parent_indices(among)
        each = queries.select([x for x in by if x != "_among"]).take(rows).append_column("_among", pc.list_flatten(among))
        return {group: rows.to_numpy()[i] for group, i in groups(each).items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(sent.value, k, cosine, tie)
        own = asked(sent.value)
        for batch in batches:
            corpus = pa.Table.from_batches([batch])
            for some in _slices(corpus):
                for group, rows in groups(some).items():
                    if group in own:
                        best.meet(some.take(pa.array(rows)), own[group])
        if best.found is not None or best.new:
            yield from best.rows(keys, corpus).to_batches(max_chunksize=BLOCK_ROWS)

    return search


def _sent(queries: DataFrame, most: int) -> pa.Table | None:
    """The queries as one table if they have ``most`` rows at most and few bytes, else nothing."""
    others = [F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in queries.columns if c != "_qvec"]
    size = queries.agg(F.count("*"), F.sum(sum(others, 8 * F.size("_qvec")))).first()
    if size[0] > most or (size[1] or 0) > SENT_BYTES:
        return None
    return queries.toArrow().combine_chunks()


def _best_pairs(q: np.ndarray, c: np.ndarray, k: int, cosine: bool, bar: np.ndarray) -> list[np.ndarray]:
    """Query and corpus row numbers and exact scores; ties go to the smaller corpus row number.

    Pairs beyond a query's ``bar``, a negative cosine or a squared distance, are left out.
    """
    q_squares, c_squares = _row_sums(q * q), _row_sums(c * c)
    q_rows, c_rows = (np.flatnonzero(x > 0) if cosine else np.arange(len(x)) for x in (q_squares, c_squares))
    found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if not len(c_rows):
        return [x[0] for x in found]
    c, c_squares = c[c_rows], c_squares[c_rows]
    step = max(1, SCORES_IN_MEMORY // len(c))
    for at in range(0, len(q_rows), step):
        rows = q_rows[at:at + step]
        fast = q[rows] @ c.T
        if cosine:
            fast /= -np.sqrt(q_squares[rows])[:, None]
            fast /= np.sqrt(c_squares)
            margin = FAST_SCORE_MARGIN
        else:
            fast *= -2
            fast += q_squares[rows, None]
            fast += c_squares
            margin = FAST_SCORE_MARGIN * (q_squares[rows, None] + c_squares.max() + 1)
        near = fast <= bar[rows, None] + margin
        if len(c) > k and np.count_nonzero(near) > k * len(rows):
            near &= fast <= np.partition(fast, k - 1, axis=1)[:, k - 1:k] + margin
        i, j = np.nonzero(near)
        exact = np.empty(len(i))
        for p in range(0, len(i), PAIRS_IN_MEMORY):
            x, y = i[p:p + PAIRS_IN_MEMORY], j[p:p + PAIRS_IN_MEMORY]
            if cosine:
                norms = np.sqrt(q_squares[rows[x]]) * np.sqrt(c_squares[y])
                exact[p:p + PAIRS_IN_MEMORY] = np.clip(_row_sums(q[rows[x]] * c[y]) / norms, -1, 1)
            else:
                exact[p:p + PAIRS_IN_MEMORY] = np.sqrt(_row_sums((c[y] - q[rows[x]]) ** 2))
        order = np.lexsort((j, -exact if cosine else exact, i))
        order = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
        for column, values in zip(found, (rows[i[order]], c_rows[j[order]], exact[order])):
            column.append(values)
    return [np.concatenate(column) for column in found]


def _group(match: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *(F.col(m).cast("string") for m in match))


def _dealt(queries: DataFrame, corpus: DataFrame, match: Sequence[str], most: int) -> DataFrame:
    """Into how many blocks the queries (``_nq``) and corpus rows (``_nc``) of each ``_group`` are dealt.

    Rows that agree in ``match`` are a group, so that a vector is only copied for queries it can meet.
    """
    group = _group(match).alias("_group")
    asked = queries.groupBy(group).agg(F.ceil(F.count("*") / most).alias("_nq"))
    held = corpus.groupBy(group).agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())  # a row per group, no vectors
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK_ROWS), F.floor(F.least(share * cores, F.col("n") / LEAST_ROWS)))
    return asked.join(held.select("_group", blocks.alias("_nc")), "_group")


def _every(blocks: Column):
    return F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))


def top_k(queries: DataFrame, corpus: DataFrame, *, query_id: str | Sequence[str], corpus_id: str,
          match: Sequence[str] = (), among: str | None = None, k: int = 5, metric: str = "cosine", tie: str | None = None,
          query_vec: str = "embedding", corpus_vec: str = "embedding", blocks: tuple[int, int] | None = None) -> DataFrame:
    """The best ``k`` corpus rows per query: (query_id, rank, corpus_id, score[, tie]).

    ``query_id`` names one or more key columns.  ``match`` columns must agree
    between a query and a candidate, and so must the vectors' lengths; nulls
    never agree.  The corpus column ``among`` must be an element of the query's
    array of that name, which holds each value once.  ``metric`` is ``cosine`` (highest first; zero or null vectors
    never match; clipped to [-1, 1]) or ``l2`` (Euclidean distance, smallest
    first).  Ties go to the smaller ``tie`` value when given, else to the smaller
    corpus id.  Scores are exact double-precision values.  ``blocks`` sets how
    many blocks queries and corpus are dealt into; without it, queries that fit
    one block are sent to the corpus, which then isn't shuffled.
    """
    keys = [query_id] if isinstance(query_id, str) else list(query_id)
    extra = [tie] if tie else []
    by = [f"_match{i}" for i in range(len(match))] + ["_dim"]
    matched = [F.col(m).alias(f"_match{i}") for i, m in enumerate(match)]
    if among:
        by.append("_among")
        matched.append(F.col(among).alias("_among"))
        match = [*match, among]
    q = queries.dropna(subset=[query_vec, *match]).select(
        *keys, F.col(query_vec).alias("_qvec"), F.size(query_vec).alias("_dim"), *matched)
    c = corpus.dropna(subset=[corpus_vec, *match]).select(
        F.col(corpus_id).alias("_cid"), *extra, F.col(corpus_vec).alias("_vec"), F.size(corpus_vec).alias("_dim"), *matched)
    schema = T.StructType([*(q.schema[x] for x in keys), *(c.schema[x] for x in ["_cid", *extra]),
                           T.StructField("score", T.DoubleType())])
    most = max(1, min(BLOCK_ROWS, FOUND_IN_MEMORY // k))
    sent = None if blocks else _sent(q, most)
    if sent is not None:
        table = corpus.sparkSession.sparkContext.broadcast(sent)
        found = c.mapInArrow(_scan_search(table, keys, by, k, metric == "cosine", tie), schema)
    else:
        if among:
            q = q.withColumn("_among", F.explode("_among"))
            queries = queries.withColumn(among, F.explode(among))
        if blocks:
            q, c = (x.withColumns({"_nq": F.lit(blocks[0]), "_nc": F.lit(blocks[1])}) for x in (q, c))
        else:
            dealt = F.broadcast(_dealt(queries, corpus, match, most))
            q, c = (x.withColumn("_group", _group([x for x in by if x != "_dim"])).join(dealt, "_group").drop("_group") for x in (q, c))
        q = q.withColumn("_q", F.pmod(F.xxhash64(*keys), "_nq").cast("int")).withColumn("_c", _every(F.col("_nc"))).drop("_nq", "_nc")
        c = c.withColumn("_c", F.pmod(F.xxhash64("_cid"), "_nc").cast("int")).withColumn("_q", _every(F.col("_nq"))).drop("_nq", "_nc")
        by += ["_q", "_c"]
        both = q.withColumn("_asks", F.lit(True)).unionByName(c.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
        found = both.repartition(*by).sortWithinPartitions(*by, F.desc("_asks")).mapInArrow(
            _block_search(keys, by, k, metric == "cosine", tie), schema)
    best = F.col("score").desc() if metric == "cosine" else F.col("score").asc()
    order = Window.partitionBy(*keys).orderBy(best, *extra, "_cid")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        *keys, "rank", F.col("_cid").alias(corpus_id), "score", *extra)


def build_index(corpus: DataFrame, path: str, *, corpus_id: str, match: Sequence[str] = ("encoder",),
                keep: Sequence[str] = (), lists: int | None = None, seed: int = 7) -> None:
    """Cluster the vectors of each ``match`` group and length into lists and save them under ``path``.

    k-means by cosine runs over all vectors of a group until its centres rest;
    half the square root of the number of distinct vectors is the default for
    ``lists``.  Vectors are stored with the ``keep`` columns in one folder per
    list, and beside them the centres, each the mean of its list's unit vectors.
    Null and zero vectors are left out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    rows = corpus.dropna(subset=["embedding", *match]).select(
        corpus_id, *match, *keep, "embedding", F.size("embedding").alias("_dim"), l2_norm("embedding").alias("_norm")).filter(
        "_norm > 0").withColumn("_unit", array_to_vector(l2_normalize("embedding", F.col("_norm")))).drop("_norm")
    listed = rows.withColumn("list", F.lit(0)).limit(0)
    done = 0
    groups = rows.groupBy(*match, "_dim").agg(F.count_distinct(F.xxhash64("embedding")).alias("n"))
    for group in groups.orderBy(*match, "_dim").collect():  # a row per encoder and length
        part = rows.filter(F.col("_dim") == group["_dim"])
        for m in match:
            part = part.filter(F.col(m) == group[m])
        k = lists or math.ceil(math.sqrt(group["n"]) / 2)
        if k == 1:
            listed = listed.union(part.withColumn("list", F.lit(done)))
        else:
            model = KMeans(k=k, seed=seed, maxIter=MOST_STEPS, tol=RESTING, distanceMeasure="cosine", featuresCol="_unit",
                           predictionCol="own").fit(part)
            listed = listed.union(model.transform(part).withColumn("list", F.col("own") + done).drop("own"))
        done += k
    vectors = os.path.join(path, "vectors")
    listed.drop("_unit", "_dim").repartition("list").write.partitionBy("list").parquet(vectors)
    units = corpus.sparkSession.read.parquet(vectors).withColumn("_unit", array_to_vector(l2_normalize("embedding")))
    centres = units.groupBy(*match, "list").agg(
        vector_to_array(Summarizer.mean(F.col("_unit"))).alias("centre"), F.min("embedding").cast("array<double>").alias("_one"))
    # Opposite vectors may cancel out; one of them then stands for the list, so that searches find it.
    centres.withColumn("centre", F.when(l2_norm("centre") > 0, F.col("centre")).otherwise(F.col("_one"))).drop("_one").write.parquet(
        os.path.join(path, "centres"))


def search_index(spark: SparkSession, path: str, queries: DataFrame, *, query_id: str, corpus_id: str,
                 match: Sequence[str] = ("encoder",), k: int = 5, probed: float = 0.25) -> DataFrame:
    """Approximate cosine top-k from a saved index: (query_id, rank, corpus_id, similarity).

    Each query is compared with the vectors of the lists whose centres are
    nearest to it, the share ``probed`` of all lists and two at least.  Lists that
    no query probes aren't read.  Similarities are exact; recall rises with ``probed``.
    """
    centres = spark.read.parquet(os.path.join(path, "centres"))
    n = centres.groupBy(*match, F.size("centre").alias("dim")).count().agg(F.max("count")).first()[0] or 0
    near = top_k(queries, centres, query_id=query_id, corpus_id="list", match=match, corpus_vec="centre",
                 k=max(2, math.ceil(n * probed))).select(query_id, "list").distinct()
    wanted = [r["list"] for r in near.select("list").distinct().collect()]  # a list number each, no vectors
    vectors = spark.read.parquet(os.path.join(path, "vectors")).filter(F.col("list").isin(wanted))
    # Each query's vector is sent once with its lists, not once for every list.
    lists = near.groupBy(query_id).agg(F.collect_list("list").alias("list"))
    return top_k(queries.join(lists, query_id), vectors, query_id=query_id, corpus_id=corpus_id,
                 match=match, among="list", k=k).withColumnRenamed("score", "similarity")
