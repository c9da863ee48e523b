"""Vector jobs over stored comment vectors and question vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.text import strip_unicode
from vidlake.operators import knn as K
from vidlake.operators import vectors as V
from vidlake.operators.growing_index import GrowingIndex
from vidlake.operators.growing_index import search as search_index
from vidlake.operators.runs import run_starts
from vidlake.session import work_dir
from vidlake.sources.tables import read_table
from vidlake.sources.vectors import replace_table


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_vectors")


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def distinct_comment_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector row per distinct stripped text, the one with the smallest vec_id."""
    return V.distinct_texts(_vectors(spark, tables_dir))


def normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector scaled to unit length, with its dimension and norm."""
    return V.normalize(_vectors(spark, tables_dir))


def widen_vectors(spark: SparkSession, tables_dir: str, dim: int = 384) -> DataFrame:
    """Vectors of ``dim`` elements as one column per position, for tools that want wide tables."""
    return V.widen(_vectors(spark, tables_dir), dim)


def pack_vectors(spark: SparkSession, tables_dir: str, dim: int = 384) -> DataFrame:
    """A wide vector table turned back into one array column of doubles."""
    wide = widen_vectors(spark, tables_dir, dim)
    return V.pack(wide, [c for c in wide.columns if c not in ("vec_id", "text")])


def scan_vectors(spark: SparkSession, tables_dir: str, dim: int = 384, limit: int | None = None) -> DataFrame:
    """Texts and vectors whose dimension matches the query encoder: a search's candidates."""
    return V.scan(_vectors(spark, tables_dir), dim, limit)


def vector_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Norms, spread and concentration of stored vectors per encoder and dimension."""
    return V.profile(_vectors(spark, tables_dir))


def knn(questions: DataFrame, vectors: DataFrame, k: int = 5, digits: int | None = 4,
        match: tuple[str, ...] = ("encoder",)) -> DataFrame:
    """Per question the ``k`` most similar vectors that agree in ``match``, with title, text and video.

    Similarity is ranked unrounded, then rounded half-to-even to ``digits``.
    """
    hits = K.top_k(questions, vectors, query_id="question_id", corpus_id="vec_id",
                   match=match, k=k, metric="cosine")
    sim = F.bround("score", digits) if digits is not None else F.col("score")
    return (hits.join(vectors.select("vec_id", "title", "text", "video_id"), "vec_id")
            .select("question_id", "rank", "vec_id", sim.alias("similarity"), "title", "text", "video_id"))


def knn_comments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every question, the ``k`` most similar comment vectors."""
    return knn(_questions(spark, tables_dir), _vectors(spark, tables_dir), k)


def replace_by_run(spark: SparkSession, runs: DataFrame, vectors: DataFrame, name: str, base: str) -> DataFrame:
    """Replace the SQL table ``name`` by the vectors of one run after the other; returns the table after the last.

    ``runs`` (run_id, vec_id, indexed_at) says which vectors a run held.  Runs
    follow each other by their earliest ``indexed_at``, then by id.
    """
    wide = vectors.select("vec_id", "text", "encoder", F.col("embedding").cast("array<double>").alias("embedding"))
    held = runs.select("run_id", "vec_id").distinct()
    order = run_starts(runs, "indexed_at").orderBy("run_start", "run_id").collect()  # a row per weekly run
    for run in [r["run_id"] for r in order] or [None]:
        rows = held.filter(F.col("run_id") == run).join(wide, "vec_id").select("run_id", *wide.columns)
        replace_table(rows, name, base)
    return spark.table(name)


def replace_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL table ``searchable_vectors`` after every weekly run has replaced it."""
    return replace_by_run(spark, read_table(spark, tables_dir, "vector_runs"), _vectors(spark, tables_dir),
                          "searchable_vectors", work_dir(spark, "vector-table"))


def index_comments(spark: SparkSession, vectors: DataFrame, path: str) -> DataFrame:
    """Save the approximate search index of comment vectors, with texts and videos, under ``path``; returns its rows."""
    K.build_index(vectors, path, corpus_id="vec_id", keep=("comment_id", "video_id", "title", "text"))
    return spark.read.parquet(f"{path}/vectors")


def build_comment_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list that every comment vector has in a newly saved search index."""
    rows = index_comments(spark, _vectors(spark, tables_dir), work_dir(spark, "comment-index"))
    return rows.select("vec_id", "encoder", F.size("embedding").cast("int").alias("dim"), F.col("list").cast("long").alias("list_id"))


def approx_knn_comments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Approximate ``k`` nearest comment vectors per question, from an index built and saved first."""
    path = work_dir(spark, "vector-lists")
    index_comments(spark, _vectors(spark, tables_dir), path)
    return K.search_index(spark, path, _questions(spark, tables_dir), query_id="question_id", corpus_id="vec_id", k=k)


def grow_by_run(spark: SparkSession, runs: DataFrame, vectors: DataFrame, path: str) -> GrowingIndex:
    """An index under ``path`` to which every run, in the order of its earliest ``indexed_at``, adds the vectors it is first to hold."""
    schema = T.StructType([*vectors.schema.fields, T.StructField("added_run_id", T.StringType())])
    index = GrowingIndex(path, schema, "vec_id", keep=("comment_id", "video_id", "title", "text", "added_run_id"))
    spark = vectors.sparkSession
    # A row per weekly run.
    order = [r["run_id"] for r in run_starts(runs, "indexed_at").orderBy("run_start", "run_id").collect()]
    numbers = spark.createDataFrame(list(enumerate(order)), T.StructType([T.StructField("run", T.LongType()), runs.schema["run_id"]]))
    first = runs.join(F.broadcast(numbers), "run_id").groupBy("vec_id").agg(F.min("run").alias("run"))
    added = vectors.join(first, "vec_id").join(F.broadcast(numbers.withColumnRenamed("run_id", "added_run_id")), "run")
    # Vectors are dealt to their runs once, so that no run reads those of the others.
    path = work_dir(spark, "vectors-by-run")
    added.hint("rebalance", "run").write.partitionBy("run").parquet(path)
    added = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.LongType())])).parquet(path)
    for run in range(len(order)):
        index.add(added.filter(F.col("run") == run).drop("run"))
    return index


def grow_comment_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list that every comment vector has once all weekly runs have added theirs to the index."""
    index = grow_by_run(spark, read_table(spark, tables_dir, "vector_runs"), _vectors(spark, tables_dir), work_dir(spark, "grown-index"))
    return index.rows(spark).select("vec_id", "encoder", F.size("embedding").cast("int").alias("dim"), "added_run_id",
                                    F.col("list").alias("list_id"))


def saved_index_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar comments per question from a saved index, and the share of it that each search read."""
    vectors = _vectors(spark, tables_dir)
    index = GrowingIndex(work_dir(spark, "saved-index"), vectors.schema, "vec_id", keep=("title", "text", "video_id"))
    index.add(vectors)
    return search_index(index, _questions(spark, tables_dir), query_id="question_id", k=k)


def retrieve_distinct(questions: DataFrame, vectors: DataFrame, k: int = 8, match: tuple[str, ...] = ()) -> DataFrame:
    """Per question the ``k`` most similar distinct texts among vectors of its length.

    In order: stripped text, blanks dropped, one row per (length, text) with
    the smallest vec_id, zero vectors dropped, then cosine top-k with ties to
    the smaller text.  Columns named in ``match`` must agree between a question
    and a vector, and texts are distinct within each of their values.
    """
    rows = vectors.filter(F.col("embedding").isNotNull()).select(
        "vec_id", *match, strip_unicode("text").alias("text"), F.size("embedding").alias("_dim"))
    rows = rows.filter(F.col("text").isNotNull() & (F.length("text") > 0))
    # Vectors follow only once it is known whose are wanted.
    first = rows.groupBy(*match, "_dim", "text").agg(F.min("vec_id").alias("vec_id")).drop("_dim")
    corpus = V.drop_zero(first.join(vectors.select("vec_id", "embedding"), "vec_id"))
    hits = K.top_k(questions, corpus, query_id="question_id", corpus_id="vec_id", match=match, k=k,
                   metric="cosine", tie="text")
    return hits.select("question_id", "rank", "text", "vec_id", "score")


def retrieve_distinct_comments(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """For every question, the eight most similar distinct comment texts over the whole corpus."""
    return retrieve_distinct(_questions(spark, tables_dir), _vectors(spark, tables_dir), k)


def nearest_vectors_l2(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every question, the ``k`` stored vectors nearest by Euclidean distance."""
    vectors = _vectors(spark, tables_dir)
    hits = K.top_k(_questions(spark, tables_dir), vectors, query_id="question_id", corpus_id="vec_id",
                   match=(), k=k, metric="l2")
    return (hits.join(vectors.select("vec_id", "text"), "vec_id")
            .select("question_id", "rank", "vec_id", F.col("score").alias("distance"), "text"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the landed tables.

_WS_SQL = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_STRIP_SQL = "regexp_replace({c}, '^WS+|WS+$', '', 'g')".replace("WS", _WS_SQL.replace("{", "{{").replace("}", "}}"))
_NORM_SQL = "sqrt(list_dot_product({e}, {e}))"

DISTINCT_COMMENT_TEXTS_SQL = f"""
SELECT text, min(vec_id) AS vec_id, arg_min(comment_id, vec_id) AS comment_id, arg_min(encoder, vec_id) AS encoder
FROM (SELECT {_STRIP_SQL.format(c='text')} AS text, vec_id, comment_id, encoder FROM comment_vectors)
WHERE text IS NOT NULL AND length(text) > 0 GROUP BY text"""
NORMALIZE_VECTORS_SQL = f"""
SELECT vec_id, CAST(len(e) AS INTEGER) AS dim, n AS norm,
       list_transform(e, lambda x: CASE WHEN n = 0 THEN 0.0 ELSE x / n END) AS unit_embedding
FROM (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, {_NORM_SQL.format(e='CAST(embedding AS DOUBLE[])')} AS n
      FROM comment_vectors WHERE embedding IS NOT NULL)"""
PACK_VECTORS_SQL = """
SELECT vec_id, text, CAST(embedding AS DOUBLE[]) AS embedding FROM comment_vectors WHERE len(embedding) = 384"""
SCAN_VECTORS_SQL = """
SELECT vec_id, text, embedding FROM comment_vectors WHERE embedding IS NOT NULL AND len(embedding) = 384"""
VECTOR_PROFILE_SQL = f"""
WITH r AS (SELECT encoder, len(embedding) AS dim, CAST(embedding AS DOUBLE[]) AS e,
                  {_NORM_SQL.format(e='CAST(embedding AS DOUBLE[])')} AS nrm
           FROM comment_vectors WHERE embedding IS NOT NULL),
n AS (SELECT encoder, dim, count(*) AS n, avg(nrm) AS mean_norm, min(nrm) AS min_norm, max(nrm) AS max_norm
      FROM r GROUP BY ALL),
cells AS (SELECT encoder, dim, nrm, unnest(e) AS x, unnest(range(dim)) AS pos FROM r),
pp AS (SELECT encoder, dim, pos, var_samp(x) AS v, avg(CASE WHEN nrm > 0 THEN x / nrm END) AS m
       FROM cells GROUP BY ALL),
s AS (SELECT encoder, dim, avg(v) AS mean_variance, sqrt(sum(m * m)) AS concentration FROM pp GROUP BY ALL)
SELECT n.encoder, CAST(n.dim AS INTEGER) AS dim, n.n, mean_norm, min_norm, max_norm, mean_variance, concentration
FROM n LEFT JOIN s USING (encoder, dim)"""
_COSINE_SQL = "greatest(-1.0, least(1.0, list_dot_product(q.e, c.e) / (q.n * c.n)))"
KNN_COMMENTS_SQL = f"""
WITH q AS (SELECT question_id, encoder, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d,
                  {_NORM_SQL.format(e='CAST(embedding AS DOUBLE[])')} AS n FROM questions WHERE embedding IS NOT NULL),
c AS (SELECT vec_id, encoder, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d, title, text, video_id,
             {_NORM_SQL.format(e='CAST(embedding AS DOUBLE[])')} AS n FROM comment_vectors WHERE embedding IS NOT NULL),
p AS (SELECT q.question_id, c.vec_id, {_COSINE_SQL} AS s, c.title, c.text, c.video_id
      FROM q JOIN c ON q.encoder = c.encoder AND q.d = c.d WHERE q.n > 0 AND c.n > 0)
SELECT question_id, CAST(rank AS INTEGER) AS rank, vec_id, round_even(s, 4) AS similarity, title, text, video_id
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY s DESC, vec_id) AS rank FROM p)
WHERE rank <= 5"""
RETRIEVE_DISTINCT_COMMENTS_SQL = f"""
WITH q AS (SELECT question_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d,
                  {_NORM_SQL.format(e='CAST(embedding AS DOUBLE[])')} AS n FROM questions WHERE embedding IS NOT NULL),
s AS (SELECT {_STRIP_SQL.format(c='text')} AS text, vec_id, embedding, len(embedding) AS d
      FROM comment_vectors WHERE embedding IS NOT NULL),
u AS (SELECT d, text, min(vec_id) AS vec_id, arg_min(embedding, vec_id) AS embedding FROM s
      WHERE text IS NOT NULL AND length(text) > 0 GROUP BY d, text),
c AS (SELECT d, text, vec_id, CAST(embedding AS DOUBLE[]) AS e,
             {_NORM_SQL.format(e='CAST(embedding AS DOUBLE[])')} AS n FROM u),
p AS (SELECT q.question_id, c.text, c.vec_id, {_COSINE_SQL} AS score
      FROM q JOIN c ON q.d = c.d WHERE q.n > 0 AND c.n > 0)
SELECT question_id, CAST(rank AS INTEGER) AS rank, text, vec_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, text) AS rank FROM p)
WHERE rank <= 8"""
NEAREST_VECTORS_L2_SQL = """
WITH q AS (SELECT question_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d FROM questions
           WHERE embedding IS NOT NULL),
c AS (SELECT vec_id, text, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d FROM comment_vectors
      WHERE embedding IS NOT NULL),
p AS (SELECT q.question_id, c.vec_id, c.text,
             sqrt(list_sum(list_transform(range(1, q.d + 1), lambda i: (q.e[i] - c.e[i]) * (q.e[i] - c.e[i])))) AS distance
      FROM q JOIN c ON q.d = c.d)
SELECT question_id, CAST(rank AS INTEGER) AS rank, vec_id, distance, text
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, vec_id) AS rank FROM p)
WHERE rank <= 3"""
WIDEN_VECTORS_SQL = (
    "SELECT vec_id, text, "
    + ", ".join(f'embedding[{i + 1}] AS "{name}"' for i, name in enumerate(V.column_names(384)))
    + " FROM comment_vectors WHERE len(embedding) = 384")

REPLACE_VECTOR_TABLE_SQL = """
WITH last AS (SELECT run_id FROM vector_runs GROUP BY run_id ORDER BY min(indexed_at) DESC, run_id DESC LIMIT 1)
SELECT DISTINCT run_id, v.vec_id, v.text, v.encoder, CAST(v.embedding AS DOUBLE[]) AS embedding
FROM last JOIN vector_runs USING (run_id) JOIN comment_vectors v USING (vec_id)
"""
