"""Vector jobs: hand-made search cases, laws, and approximate recall against the exact search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vidlake.operators import embed as E
from vidlake.operators import knn as K
from vidlake.operators import vectors as V
from vidlake.plans.retrieval import approx_knn_comments, build_comment_index, pack_vectors, retrieve_distinct
from vidlake.sources.tables import read_table


def test_distinct_retrieval_case(spark):
    questions = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None)],
                                      "question_id long, embedding array<float>")
    corpus = spark.createDataFrame(
        [(10, " a ", [1.0, 0.0]), (11, "b", [3.0, 4.0]), (12, "c", [0.0, 2.0]), (13, "d", [-1.0, 0.0]),
         (14, "e", [0.0, 0.0]), (15, "f", [1.0, 0.0, 0.0]), (16, "a", [0.0, 1.0]), (17, "  ", [1.0, 0.0])],
        "vec_id long, text string, embedding array<float>")
    rows = retrieve_distinct(questions, corpus, 8).orderBy("rank").collect()
    assert [r["question_id"] for r in rows] == [1, 1, 1, 1]
    assert [r["text"] for r in rows] == ["a", "b", "c", "d"]
    assert [round(r["score"], 9) for r in rows] == [1.0, 0.6, 0.0, -1.0]


def test_l2_and_ties(spark):
    questions = spark.createDataFrame([(1, [0.0, 0.0])], "question_id long, embedding array<float>")
    corpus = spark.createDataFrame([(5, [1.0, 0.0]), (4, [0.0, 1.0]), (6, [0.0, 0.0]), (7, [3.0, 4.0])],
                                   "vec_id long, embedding array<float>")
    rows = K.top_k(questions, corpus, query_id="question_id", corpus_id="vec_id", match=(), k=3,
                   metric="l2").orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in rows] == [(6, 0.0), (4, 1.0), (5, 1.0)]


def test_blocks_give_the_same_answer(spark, sf001):
    q, c = read_table(spark, sf001, "questions"), read_table(spark, sf001, "comment_vectors")
    one = K.top_k(q, c, query_id="question_id", corpus_id="vec_id", match=("encoder",), k=5)
    many = K.top_k(q, c, query_id="question_id", corpus_id="vec_id", match=("encoder",), k=5,
                   blocks=(3, 4))
    assert sorted(one.collect()) == sorted(many.collect())


def test_few_questions_leave_the_corpus_where_it_is(spark, sf001):
    hits = K.top_k(read_table(spark, sf001, "questions"), read_table(spark, sf001, "comment_vectors"),
                   query_id="question_id", corpus_id="vec_id", match=("encoder",), k=5)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    before_scan = plan[plan.index("MapInArrow"):].split("Initial Plan")[0]
    assert "Exchange" in plan and "Exchange" not in before_scan


def test_questions_too_large_to_send_are_dealt_into_blocks(spark, sf001, monkeypatch):
    q, c = read_table(spark, sf001, "questions"), read_table(spark, sf001, "comment_vectors")
    search = lambda: sorted(K.top_k(q, c, query_id="question_id", corpus_id="vec_id", match=("encoder",), metric="l2", tie="vec_id").collect())
    sent = search()
    monkeypatch.setattr(K, "SENT_BYTES", 1000)
    assert search() == sent


def test_pack_undoes_widen(spark, sf001):
    stored = {r["vec_id"]: [float(x) for x in r["embedding"]] for r in
              read_table(spark, sf001, "comment_vectors").filter(F.size("embedding") == 384).collect()}
    packed = {r["vec_id"]: r["embedding"] for r in pack_vectors(spark, sf001).collect()}
    assert packed == stored


def test_normalized_vectors_have_unit_length(spark, sf001):
    rows = V.normalize(read_table(spark, sf001, "comment_vectors")).collect()
    for r in rows:
        length = sum(x * x for x in r["unit_embedding"]) ** 0.5
        assert length == pytest.approx(1.0 if r["norm"] > 0 else 0.0, abs=1e-9)


def test_approximate_recall(spark, data_root):
    tables = f"{data_root}/sf0.1"
    q, c = read_table(spark, tables, "questions"), read_table(spark, tables, "comment_vectors")
    exact = {}
    for r in K.top_k(q, c, query_id="question_id", corpus_id="vec_id", match=("encoder",), k=5).collect():
        exact.setdefault(r["question_id"], set()).add(r["vec_id"])
    approx = {}
    for r in approx_knn_comments(spark, tables).collect():
        approx.setdefault(r["question_id"], set()).add(r["vec_id"])
    full = {qid: ids for qid, ids in exact.items() if len(ids) == 5}
    found = sum(len(ids & approx.get(qid, set())) for qid, ids in full.items())
    assert found >= 0.9 * 5 * len(full)
    assert all(qid in approx for qid in full)


def test_index_lists_hold_similar_vectors(spark, data_root):
    tables = f"{data_root}/sf0.1"
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in read_table(spark, tables, "comment_vectors").collect()
               if r["embedding"] is not None and any(r["embedding"])}
    rows = build_comment_index(spark, tables).toPandas()
    assert sorted(rows.vec_id) == sorted(vectors)
    assert rows.groupby("list_id")[["encoder", "dim"]].nunique().max().max() == 1
    for _, group in rows.groupby(["encoder", "dim"]):
        units = np.array([vectors[v] / np.linalg.norm(vectors[v]) for v in group.vec_id])
        names, own = np.unique(group.list_id, return_inverse=True)
        n = len({vectors[v].tobytes() for v in group.vec_id})
        assert max(1, n ** 0.5 / 4) <= len(names) <= 4 * n ** 0.5
        centres = np.array([units[own == i].mean(axis=0) for i in range(len(names))])
        likeness = units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
        settled = likeness[np.arange(len(own)), own] >= likeness.max(axis=1) - 1e-4
        assert settled.mean() >= 0.95


def test_index_of_few_and_opposite_vectors(spark, scratch):
    corpus = spark.createDataFrame([(1, "a", [1.0, 0.0]), (2, "a", [-1.0, 0.0]), (3, "b", [1.0, 0.0]), (4, "b", [0.0, 0.0]),
                                    (5, "b", None)], "vec_id long, encoder string, embedding array<float>")
    K.build_index(corpus, f"{scratch}/few", corpus_id="vec_id")
    found = K.search_index(spark, f"{scratch}/few", corpus.withColumnRenamed("vec_id", "q"), query_id="q", corpus_id="vec_id", k=1)
    assert {(r["q"], r["vec_id"]) for r in found.collect()} == {(1, 1), (2, 2), (3, 3)}


def test_search_reads_only_probed_lists(spark, sf001, scratch):
    corpus = read_table(spark, sf001, "comment_vectors").filter(F.col("encoder") == "enc-mini-384")
    K.build_index(corpus, f"{scratch}/index", corpus_id="vec_id", lists=6)
    lists = spark.read.parquet(f"{scratch}/index/vectors")
    one = corpus.filter("vec_id = %d" % lists.first()["vec_id"]).withColumnRenamed("vec_id", "question_id")
    found = K.search_index(spark, f"{scratch}/index", one, query_id="question_id", corpus_id="vec_id", k=500, probed=0.1)
    near = {r["vec_id"] for r in found.collect()}
    touched = {r["list"] for r in lists.filter(F.col("vec_id").isin(list(near))).select("list").distinct().collect()}
    assert one.first()["question_id"] in near and len(touched) == 2
    assert "PartitionFilters: [list" in found._jdf.queryExecution().toString()


def test_equal_vectors_tie_by_id(spark):
    questions = spark.createDataFrame([("x", 1, [1.0, 0.0])], "a string, b int, embedding array<float>")
    corpus = spark.range(200).selectExpr("id", "array(cast(1 as float), cast(0 as float)) embedding")
    rows = K.top_k(questions, corpus, query_id=["a", "b"], corpus_id="id", k=3, blocks=(1, 4)).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [("x", 1, 1, 0, 1.0), ("x", 1, 2, 1, 1.0), ("x", 1, 3, 2, 1.0)]


def test_search_memory_stays_small_in_large_blocks():
    pick = np.random.default_rng(5)
    q, c = (pick.standard_normal((n, 256)).astype(np.float32) for n in (6000, 16000))
    table = lambda ids, x, name: pa.table({ids: np.arange(len(x)), name: pa.array(list(x)), "_dim": np.full(len(x), 256)})
    queries, corpus = table("q", q, "_qvec"), table("_cid", c, "_vec")
    tracemalloc.start()
    found = K._cell_search(["q"], 3, True, None)(queries, corpus).to_pandas()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 << 20
    some = found[found["q"] % 100 == 0].sort_values(["q", "score"], ascending=[True, False])
    q, c = (x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None] for x in (q[::100], c))
    assert some["_cid"].to_numpy().reshape(-1, 3).tolist() == np.argsort(-(q @ c.T), axis=1)[:, :3].tolist()


def test_vectors_are_only_copied_for_queries_of_their_group(spark):
    queries = spark.range(40000).selectExpr("id % 400 as list")
    corpus = spark.range(8000).selectExpr("id % 400 as list")
    dealt = K._dealt(queries, corpus, ["list"], 1000).select("_nq", "_nc").distinct().collect()
    assert [tuple(r) for r in dealt] == [(1, 1)]


def test_encoding_a_large_batch_holds_few_texts_in_double_precision():
    n, dim = 10000, 384
    buckets = pa.array([[i % dim, i % 7] if i % 5 else None for i in range(n)], pa.list_(pa.int32()))
    signs = pa.array([[1.0, -1.0] if i % 5 else None for i in range(n)], pa.list_(pa.float64()))
    tracemalloc.start()
    found = E._densify(dim, True).func(buckets, signs)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40 << 20
    assert found[5].as_py() is None and len(found) == n
    assert {i: x for i, x in enumerate(found[9999].as_py()) if x} == {9999 % dim: pytest.approx(0.5 ** 0.5), 9999 % 7: pytest.approx(-0.5 ** 0.5)}


def test_a_search_by_list_sends_each_question_once(spark, sf001, scratch, monkeypatch):
    questions, corpus = read_table(spark, sf001, "questions"), read_table(spark, sf001, "comment_vectors")
    K.build_index(corpus, f"{scratch}/index", corpus_id="vec_id", lists=8)
    sizes, send = [], K._sent
    monkeypatch.setattr(K, "_sent", lambda queries, most: sizes.append(queries.count()) or send(queries, most))
    search = lambda: sorted(K.search_index(spark, f"{scratch}/index", questions, query_id="question_id", corpus_id="vec_id", probed=0.5).collect())
    sent = search()
    assert sent and 0 < sizes[-1] <= questions.count()
    monkeypatch.setattr(K, "SENT_BYTES", 0)
    assert search() == sent


def test_a_block_search_lets_go_of_corpus_rows_as_they_pass():
    pick = np.random.default_rng(6)
    dim, n, held = 256, 2000, []
    whole = pa.schema([("q", pa.int64()), ("_qvec", pa.list_(pa.float32())), ("_cid", pa.int64()), ("_vec", pa.list_(pa.float32())),
                       ("_dim", pa.int32()), ("_q", pa.int32()), ("_asks", pa.bool_())])

    def batch(at, block, asks, x):
        own = {("q" if asks else "_cid"): pa.array(np.arange(at, at + len(x))), ("_qvec" if asks else "_vec"): pa.array(list(x), pa.list_(pa.float32()))}
        rest = {"_dim": np.full(len(x), dim), "_q": np.full(len(x), block), "_asks": np.full(len(x), asks)}
        return pa.RecordBatch.from_arrays([pa.array((own | rest).get(f.name, pa.nulls(len(x), f.type))).cast(f.type) for f in whole], schema=whole)

    queries = [pick.standard_normal((50, dim)).astype(np.float32) for _ in range(2)]
    best = [np.zeros((50, 0)), np.zeros((50, 0))]

    def batches():
        for block in range(3):  # nothing is asked of the last one
            if block < 2:
                yield batch(100 * block, block, True, queries[block])
            for at in range(0, 20 * n, n):
                x = pick.standard_normal((n, dim)).astype(np.float32)
                if block < 2:
                    unit = (x / np.linalg.norm(x.astype(float), axis=1)[:, None]).T
                    best[block] = np.hstack([best[block], queries[block].astype(float) @ unit])
                yield batch(at, block, False, x)
                held.append(pa.total_allocated_bytes())

    before = pa.total_allocated_bytes()
    found = pa.Table.from_batches(K._block_search(["q"], ["_dim", "_q"], 3, True, None)(batches())).to_pandas()
    assert max(held) - before < 16 << 20  # all corpus rows of a block take 40 MB
    found = found.sort_values(["q", "score"], ascending=[True, False])
    assert found["q"].tolist() == [q for start in (0, 100) for q in range(start, start + 50) for _ in range(3)]
    assert found["_cid"].to_numpy().reshape(-1, 3).tolist() == np.argsort(-np.vstack(best), axis=1)[:, :3].tolist()


def test_a_filter_on_vectors_does_not_encode_texts_twice(spark):
    texts = spark.createDataFrame([(1, "good song"), (2, None)], "id int, text string")
    vectors = E.embed(texts, "text").dropna(subset=["embedding"])
    assert [r["id"] for r in vectors.collect()] == [1]
    assert vectors._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
