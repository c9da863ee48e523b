"""Exact search for the highest inner products in a tree of metric nodes.

Inner products become distances: with one more coordinate that gives every row
the same length ``R``, the distance from query ``q`` to row ``x`` is
``sqrt(|q|^2 + R^2 - 2 q.x)``, so the highest product is the nearest row.  The
rows form a tree of three levels, all of whose nodes know how far their rows
reach (the covering radius) and how far they are from their parent:

* regions around rows drawn from the table (``MOST_REGIONS`` at most, so that
  every task can hold their centres), cut into parts of bounded size,
* pages of up to ``PAGE_ROWS`` rows, each one record of the written tree,
* rows, each with its distance to the centre of its page.

A query first searches the region that it lies in.  That gives it a score to
beat, and only regions that may beat it are searched in turn.  Inside a task the
most promising page is opened first, and the triangle inequality on stored
distances tells which pages and rows need no computation.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vidlake.llm.blocks import keep
from vidlake.llm.integer_vectors import matrix, scaled, usable
from vidlake.sources.tables import read_table

MOST_REGIONS = 4096
PART_ROWS = 65536
PAGE_ROWS = 128
#: Share of the largest possible distance by which rounding may move a bound.
SLACK = 1e-6
#: Rows compared with all centres at a time.
STEP = 1024
PAGE = pa.schema([
    ("region", pa.int32()), ("part", pa.int32()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()),
    ("to_region", pa.float64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.int64())),
    ("to_centre", pa.list_(pa.float64()))])


class Space:
    """Integer vectors of one width as points at distance ``sqrt(square)`` from the origin."""

    def __init__(self, width: int, square: int):
        self.width, self.square = width, float(square)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        rows = vectors.astype(float)
        return np.column_stack([rows, np.sqrt(np.maximum(self.square - (rows ** 2).sum(1), 0))])

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors.astype(float), np.zeros(len(vectors))])

    def slack(self, query: np.ndarray) -> float:
        return SLACK * (1 + math.sqrt(query @ query + self.square))

    def distance(self, query: np.ndarray, score: float) -> float:
        """How far rows of this score are from the query."""
        return math.sqrt(max(query @ query + self.square - 2 * score, 0))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def closest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and distance of every point's nearest centre."""
    number, away = np.empty(len(points), int), np.empty(len(points))
    for at in range(0, len(points), STEP):
        table = distances(points[at:at + STEP], centres)
        number[at:at + STEP], away[at:at + STEP] = table.argmin(1), table.min(1)
    return number, away


def pages(space: Space, ids: np.ndarray, vectors: np.ndarray, region: np.ndarray) -> Iterator[dict]:
    """Lay the rows of one part of a region into pages around rows of their own."""
    points = space.points(vectors)
    centres = points[np.linspace(0, len(points) - 1, -(-len(points) // PAGE_ROWS)).astype(int)]
    number, far = closest(points, centres)
    order = np.lexsort((far, number))
    for own in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        centre = centres[number[own[0]]]
        for at in range(0, len(own), PAGE_ROWS):  # nearer rows first, so that crowded centres get rings
            rows = own[at:at + PAGE_ROWS]
            yield {"centre": centre, "radius": far[rows[-1]], "to_region": float(distances(centre[None], region[None])[0, 0]),
                   "ids": ids[rows], "vectors": vectors[rows].ravel(), "to_centre": far[rows]}


class Tree:
    """The pages of one part of a region, searched for one query after another."""

    def __init__(self, space: Space, table: pa.Table):
        self.space = space
        self.centres = np.array(table["centre"].to_pylist()).reshape(table.num_rows, space.width + 1)
        self.radius, self.to_region = table["radius"].to_numpy(), table["to_region"].to_numpy()
        self.ids, self.vectors, self.to_centre = (
            [page.values.to_numpy() for page in table[c]] for c in ("ids", "vectors", "to_centre"))
        self.scored = 0

    def search(self, own: int, query: np.ndarray, away: float, k: int, beat: int | None) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) with scores of at least ``beat``, without the row ``own``.

        ``away`` is the query's distance to the centre of the region.
        """
        point = self.space.queries(query[None])[0]
        slack = self.space.slack(point)
        found: list[tuple[int, int]] = []  # (score, -id), the worst first
        limit = math.inf if beat is None else self.space.distance(point, beat) + slack
        hopes = np.maximum(np.abs(away - self.to_region) - self.radius, 0)
        queue = [(hope, 0.0, i) for i, hope in enumerate(hopes.tolist()) if hope <= limit]
        heapq.heapify(queue)
        while queue and queue[0][0] <= limit:
            hope, distance, i = heapq.heappop(queue)
            if not distance:  # so far judged by stored distances only
                distance = float(np.linalg.norm(point - self.centres[i])) + 1e-300
                heapq.heappush(queue, (max(distance - self.radius[i], hope), distance, i))
                continue
            rows = np.flatnonzero(np.abs(distance - self.to_centre[i]) <= limit)
            scores = self.vectors[i].reshape(-1, self.space.width)[rows] @ query
            self.scored += len(rows)
            good = np.ones(len(rows), bool) if beat is None else scores >= beat
            for score, row in zip(scores[good].tolist(), self.ids[i][rows[good]].tolist()):
                if row == own:
                    continue
                if len(found) < k:
                    heapq.heappush(found, (score, -row))
                elif (score, -row) > found[0]:
                    heapq.heapreplace(found, (score, -row))
            if len(found) == k:
                limit = min(limit, self.space.distance(point, found[0][0]) + slack)
        return [(score, -row) for score, row in found]


def nearest(spark: SparkSession, queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product with every query: query_id, rank, vec_id, score.

    ``queries`` and ``rows`` have vec_id and vector (whole numbers; products must
    fit 64 bits).  A row never answers a query with its own vec_id.  Ties go to
    the smaller vec_id.  Fewer rows come back only where there are fewer.

    Rows with a null id or vector take no part.  Rows equal in id and vector
    count once; an id with several vectors is found by each of them, and asks
    with the smallest.  Shorter vectors count as ending in zeros.
    """
    def plain(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).dropna()

    queries, rows = plain(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), plain(rows)
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    whole = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(square).alias("square")).first()
    width = max(whole["width"] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    space = Space(width, whole["square"] or 0)
    regions = min(MOST_REGIONS, max(1, math.isqrt(whole["n"]) // 4))
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(1, whole["n"] // regions))) == 0)
    drawn = sorted({tuple(r["vector"]) for r in drawn.limit(2 * MOST_REGIONS).collect()}) or [()]
    centres = space.points(matrix(pa.array(drawn, pa.list_(pa.int64())), width))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, away = closest(space.points(matrix(batch["vector"], width)), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region.astype(np.int32)), pa.array(away)],
                                             names=["vec_id", "vector", "region", "away"])

    # Equal vectors score equally, so of each only the smallest ids can be among the best.
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    apart = rows.withColumn("_nth", F.dense_rank().over(smallest)).filter(F.col("_nth") <= k + 1).drop("_nth").distinct()
    placed = keep(spark, apart.mapInArrow(place, "vec_id long, vector array<long>, region int, away double"), "regions")
    sizes = keep(spark, placed.groupBy("region").agg(
        F.max("away").alias("radius"), F.ceil(F.count("*") / PART_ROWS).alias("parts")), "region-sizes")
    reach = {r["region"]: r for r in sizes.collect()}  # a row per region

    def lay(table: pa.Table) -> pa.Table:
        region, part = table["region"][0].as_py(), table["part"][0].as_py()
        table = table.sort_by([("vec_id", "ascending")])
        found = pages(space, table["vec_id"].to_numpy(), matrix(table["vector"], width), centres[region])
        return pa.Table.from_pylist([{"region": region, "part": part, **page} for page in found], schema=PAGE)

    cut = placed.join(F.broadcast(sizes.drop("radius")), "region").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    tree = keep(spark, cut.select("vec_id", "vector", "region", "part").groupBy("region", "part").applyInArrow(lay, from_arrow_schema(PAGE)), "tree-pages")
    numbers = np.array(sorted(reach), int)
    radius, cuts = np.array([reach[r]["radius"] for r in numbers]), [reach[r]["parts"] for r in numbers]

    def visits(home: bool):
        """Queries with the parts to search: the first part of the nearest region, or all others that may beat it."""
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches if len(numbers) else ():
                for batch in (whole.slice(at, STEP) for at in range(0, whole.num_rows, STEP)):
                    points = space.queries(matrix(batch["vector"], width))
                    away, beat = distances(points, centres[numbers]), batch["beat"].to_pylist()
                    visited = []
                    for i, (point, first) in enumerate(zip(points, away.argmin(1))):
                        limit = math.inf if beat[i] is None else space.distance(point, beat[i]) + space.slack(point)
                        for r in [first] if home else np.flatnonzero(away[i] - radius <= limit):
                            visited += [(i, r, p) for p in range(cuts[r]) if ((r, p) == (first, 0)) == home]
                    i, r, p = np.array(visited, int).reshape(-1, 3).T
                    asked = batch.take(pa.array(i))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[r].astype(np.int32)), pa.array(p.astype(np.int32)), asked["vec_id"], asked["vector"],
                         pa.array(away[i, r]), asked["beat"]], names=["region", "part", "query_id", "vector", "away", "beat"])
        return choose

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        hits = []
        if asked.num_rows and found.num_rows:
            below = Tree(space, found)
            vectors = matrix(asked["vector"], width)
            for own, query, away, beat in zip(asked["query_id"].to_pylist(), vectors, asked["away"].to_pylist(), asked["beat"].to_pylist()):
                hits += [(own, row, score) for score, row in below.search(own, query, away, k, beat)]
        columns = zip(*hits) if hits else [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def searched(asked: DataFrame, home: bool) -> DataFrame:
        visit = asked.mapInArrow(visits(home), "region int, part int, query_id long, vector array<long>, away double, beat long")
        return visit.groupBy("region", "part").cogroup(tree.groupBy("region", "part")).applyInArrow(
            search, "query_id long, vec_id long, score long")

    at_home = keep(spark, searched(queries.withColumn("beat", F.lit(None).cast("long")), True), "first-hits")
    beat = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("beat"))
    others = searched(queries.join(beat, "vec_id", "left"), False)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return at_home.union(others).withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best rows of the whole ``embeddings`` table for every hundredth row, scored in steps of 1/1024."""
    rows = read_table(spark, tables_dir, "embeddings").filter(usable("embedding")).select(
        "vec_id", scaled("embedding", 1024).alias("vector"))
    return nearest(spark, rows.filter(F.col("vec_id") % 100 == 0), rows)
