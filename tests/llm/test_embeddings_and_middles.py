"""Gap-filling texts, hard negatives and exact search against plain statements of their rules."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import hard_negatives, metric_tree, middles

SCHEMA = "vec_id long, label int, embedding array<float>, region string, vector string"


@pytest.fixture(scope="module")
def embeddings():
    """Clustered vectors with exact copies, opposite and zero vectors, nulls and numbers that aren't finite."""
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((6, 70))
    rows = {}
    for i in range(1200):
        label = i % 6
        rows[i] = (label, (centres[label] * pick.uniform(0.1, 1) + pick.standard_normal(70) * 0.3).astype(np.float32).tolist())
    for i in range(300, 700):
        rows[i] = (rows[i][0], rows[300][1])  # a third of the rows are one vector
    rows |= {3: (None, rows[3][1]), 5: (1, None), 7: (2, [math.nan] * 70), 9: (2, [None] * 70), 10: (1, [math.inf] + [0.0] * 69),
             20: (2, [0.0] * 70), 40: (3, [-x for x in rows[41][1]]), 50: (2, rows[50][1][:30]), 60: (0, [])}
    return rows


@pytest.fixture(scope="module")
def table(spark, embeddings):
    return spark.createDataFrame([(i, label, v, "clash", "clash") for i, (label, v) in embeddings.items()], SCHEMA)


def whole_numbers(embeddings, factor, labelled):
    good = {i: v for i, (label, v) in embeddings.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)
            and not (labelled and label is None)}
    return {i: [math.floor(factor * float(x)) for x in v] + [0] * (70 - len(v)) for i, v in good.items()}


def best_first(vectors, query, ids):
    score = {i: sum(a * b for a, b in zip(vectors[query], vectors[i])) for i in ids}
    return sorted(((s, i) for i, s in score.items()), key=lambda x: (-x[0], x[1]))


def test_neighbours_match_all_products(spark, table, embeddings):
    vectors = whole_numbers(embeddings, 1024, False)
    want = {(q, rank, i, s) for q in vectors if q % 20 == 0
            for rank, (s, i) in enumerate(best_first(vectors, q, set(vectors) - {q})[:10], 1)}
    rows = table.filter(metric_tree.usable("embedding")).select("vec_id", metric_tree.scaled("embedding", 1024).alias("vector"), "label")
    got = metric_tree.nearest(spark, rows.filter("vec_id % 20 = 0"), rows.union(rows)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = rows.filter("vec_id in (0, 1, 2)")
    assert metric_tree.nearest(spark, few, few).count() == 6
    assert metric_tree.nearest(spark, few.limit(0), few).isEmpty()
    assert metric_tree.nearest(spark, few, few.limit(0)).isEmpty()


def test_stored_distances_spare_computations():
    pick = np.random.default_rng(1)
    vectors = np.rint(pick.standard_normal((40, 16))[np.arange(8000) % 40] * 900 + pick.standard_normal((8000, 16)) * 30).astype(np.int64)
    space = metric_tree.Space(16, int((vectors ** 2).sum(1).max()))
    centre = space.points(vectors[:1])[0]
    pages = [{"region": 0, "part": 0, **p} for p in metric_tree.pages(space, np.arange(8000), vectors, centre)]
    tree = metric_tree.Tree(space, metric_tree.pa.Table.from_pylist(pages, schema=metric_tree.PAGE))
    for q in range(20):
        away = float(np.linalg.norm(space.queries(vectors[q:q + 1])[0] - centre))
        found = sorted(tree.search(q, vectors[q], away, 5, None), key=lambda x: (-x[0], x[1]))
        scores = vectors @ vectors[q]
        assert found == [(scores[i], i) for i in np.lexsort((np.arange(8000), -scores)) if i != q][:5]
    assert tree.scored < 20 * 8000 / 4


def test_intervals_hold_the_scores():
    pick = np.random.default_rng(2)
    rows = pick.integers(-300, 300, (500, 100))
    rows[0], rows[1] = 0, rows[2]
    turn = hard_negatives.rotation(100)
    for anchor in [*rows[1:20], np.full(100, 7)]:
        low, high = hard_negatives.intervals(anchor, turn, *hard_negatives.encode(rows, turn))
        scores = rows @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert np.mean(high - low) < np.mean(2 * np.linalg.norm(rows, axis=1) * np.linalg.norm(anchor))


def test_hard_negatives_match_all_products(spark, table, embeddings):
    vectors = whole_numbers(embeddings, 256, True)
    label = {i: embeddings[i][0] for i in vectors}
    want = set()
    for a in vectors:
        if a % 20:
            continue
        others = [i for i in vectors if label[i] != label[a]]
        ranked = best_first(vectors, a, others)
        for p_score, p in best_first(vectors, a, [i for i in vectors if label[i] == label[a] and i != a])[:5]:
            fit = [(s, i) for s, i in ranked if 30 * p_score <= 100 * s <= 90 * p_score][:10]
            want |= {(a, p, rank, i, p_score, s) for rank, (s, i) in enumerate(fit, 1)}
    got = hard_negatives.mine(spark, table.union(table), F.col("vec_id") % 20 == 0).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives.mine(spark, table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def cut(doc_id, text):
    """One text rearranged character by character."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_middles_move_behind_their_marks(spark):
    pick = random.Random(4)
    texts = {i: "".join(pick.choice("ab é😀\n\0日<>PSM") for _ in range(pick.randint(0, 60))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "a <P> b", 1003: "x<M>", 1004: "long é " * 500_000, 1005: "x", None: "no id"}
    rows = [(i, t, "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, form string")
    found = middles.fill_in_middle(docs).withColumn("again", middles.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == cut(r["doc_id"], texts[r["doc_id"]])
        assert r["again"] == r["text"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert middles.fill_in_middle(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        middles.fill_in_middle(docs, marks=("<P>", "<P>", "<M>"))
