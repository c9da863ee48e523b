"""Embedding, saved indexes, and the physical plans the jobs are meant to get."""

import numpy as np
import pytest

from vidlake.operators.embed import embed
from vidlake.plans.documents import chunk_documents, index_documents, read_sheet_documents
from vidlake.sources.vectors import save_index


def test_hashing_encoder_is_unit_length_and_stable(spark):
    df = spark.createDataFrame([(1, "great live version ライブ最高"), (2, None), (3, "")], "id long, text string")
    first = {r["id"]: r["embedding"] for r in embed(df, "text").collect()}
    again = {r["id"]: r["embedding"] for r in embed(df.repartition(3), "text").collect()}
    assert first == again
    assert len(first[1]) == 384 and sum(x * x for x in first[1]) == pytest.approx(1.0, abs=1e-5)
    assert first[2] is None and first[3] == [0.0] * 384


def test_user_encoder_is_called_in_batches(spark):
    sizes = spark.sparkContext.accumulator(0)
    calls = spark.sparkContext.accumulator(0)

    def encoder(texts):
        calls.add(1)
        sizes.add(len(texts))
        return np.array([[len(t), 1.0] for t in texts])
    df = spark.createDataFrame([(i, "x" * i) for i in range(10)], "id long, text string").coalesce(1)
    rows = {r["id"]: r["embedding"] for r in embed(df, "text", encoder, batch_size=4).collect()}
    assert calls.value == 3 and sizes.value == 10
    assert rows[3] == pytest.approx([3 / 10 ** 0.5, 1 / 10 ** 0.5])


def test_sheet_chunks_and_index(spark, sf001, scratch):
    docs = read_sheet_documents(spark, sf001)
    chunks = chunk_documents(spark, sf001)
    texts = {(r["path"], r["row_no"]): r["text"] for r in docs.collect()}
    for r in chunks.collect():
        assert r["text"] in texts[(r["path"], r["row_no"])] and 0 < len(r["text"]) <= 2000
    index = index_documents(docs, f"{scratch}/index")
    assert index.count() == chunks.count()
    with pytest.raises(Exception):
        save_index(index, f"{scratch}/index")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_and_terms_stay_in_the_jvm(spark, sf001):
    from vidlake.plans.text_analysis import clean_comments_light, comment_terms
    for df in (clean_comments_light(spark, sf001), comment_terms(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_per_group_limits_are_pushed_before_the_shuffle(spark, sf001):
    from vidlake.plans.exploration import top_videos_per_channel
    from vidlake.plans.ingestion import cap_comments_per_video
    for df in (top_videos_per_channel(spark, sf001), cap_comments_per_video(spark, sf001)):
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from vidlake.plans.retrieval import scan_vectors
    plan = _plan(scan_vectors(spark, sf001).select("vec_id"))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "title" not in read and "video_id" not in read
