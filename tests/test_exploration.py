"""Profiles on hand-made columns: quartiles, constant columns, joins and null shares."""

import pytest

from vidlake.operators import profile as P
from vidlake.operators.joins import join_comments, without_children


def _quartiles(values):
    xs = sorted(v for v in values if v is not None)
    out = []
    for p in (0.25, 0.5, 0.75):
        pos = p * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        out.append(xs[lo] + (pos - lo) * (xs[hi] - xs[lo]))
    return out


def test_describe_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x long")
    row = P.describe(df, ["x"]).first()
    assert (row["count"], row["mean"], row["min"], row["max"]) == (4, 4.0, 1.0, 10.0)
    assert [row["q25"], row["q50"], row["q75"]] == [1.75, 2.5, 4.75]
    assert row["stddev"] == pytest.approx(4.0825, abs=1e-4)


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_exact_quantiles_with_a_hot_value(spark, ranges):
    values = [7] * 500 + list(range(100)) + [None] * 5 + [10 ** 9]
    df = spark.createDataFrame([(v, v if v is None else -v) for v in values], "a long, b long")
    got = P.exact_quantiles(df, ["a", "b"], ranges=ranges)
    assert got["a"] == pytest.approx(_quartiles(values))
    assert got["b"] == pytest.approx(_quartiles([None if v is None else -v for v in values]))


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5), (None, 5)], "a long, b long")
    rows = {r["column_name"]: r for r in P.describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["q50"] is None and rows["a"]["mean"] is None
    assert rows["b"]["q25"] == 5.0 and rows["b"]["stddev"] == 0.0
    hist = P.histogram(df, ["b"], 30).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in hist] == [(1, 5.0, 5.0, 2)]
    corr = {(r["x_column"], r["y_column"]): r for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("b", "b")]["correlation"] is None and corr[("a", "b")]["n_pairs"] == 0


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "x double")
    bins = {r["bin"]: r["n"] for r in P.histogram(df, ["x"], 5).collect()}
    assert bins == {1: 2, 2: 2, 3: 2, 4: 2, 5: 3}


def test_join_and_null_share(spark):
    videos = spark.createDataFrame([("r", "v1", 1), ("r", "v2", 2)], "run_id string, video_id string, like_count long")
    comments = spark.createDataFrame([("r", "v1", "c1", "t"), ("r", "v1", "c2", "t"), ("r", "v1", "c3", "t"),
                                      ("r", "v9", "c4", "t"), ("r", None, "c5", "t")],
                                     "run_id string, video_id string, comment_id string, text_display string")
    joined = join_comments(videos, comments)
    assert joined.count() == 4
    assert [r["video_id"] for r in without_children(videos, comments).collect()] == ["v2"]
    shares = {r["column_name"]: r["null_share"] for r in P.null_profile(joined).collect()}
    assert shares["text_display"] == 0.25
