"""Week-to-week jobs on made-up rows and against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

from vidlake.functions.sentiment import sentiment_score
from vidlake.operators.terms import DEFAULT_STOPWORDS
from vidlake.plans import trends
from vidlake.plans.curation import current_comments, store_rejects
from vidlake.plans.text_analysis import comment_terms
from vidlake.schemas import VIDEO, landed_schema


def test_trending_terms_match_plain_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    days = {r["comment_id"]: r["published_at"].date() for r in current_comments(spark, tables).collect()}
    counts = defaultdict(Counter)
    for r in comment_terms(spark, tables).collect():
        day = days[r["comment_id"]]
        if r["term"] not in DEFAULT_STOPWORDS:
            counts[day - dt.timedelta(days=day.weekday())][r["term"]] += 1
    want = set()
    for week, terms in counts.items():
        before = counts.get(week - dt.timedelta(days=7), Counter())
        rose = sorted((before[t] - n, -n, t.encode()) for t, n in terms.items() if n > before[t])[:30]
        want |= {(week, i, t.decode(), -n, -n + g, -g) for i, (g, n, t) in enumerate(rose, 1)}
    assert {tuple(r) for r in trends.weekly_trending_terms(spark, tables).collect()} == want


def test_weeks_start_on_monday_in_utc(spark):
    instants = ["2025-01-05T23:59:59Z", "2025-01-06T00:00:00Z", "1969-12-28T12:00:00Z"]
    df = spark.createDataFrame([(x,) for x in instants], "t string").selectExpr("cast(t as timestamp) as t")
    assert [str(r[0]) for r in df.select(trends.week_of("t")).collect()] == ["2024-12-30", "2025-01-06", "1969-12-22"]


def test_drift_of_turning_and_vanishing_centres(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    # Run ids are in no order of time; the last run is delivered twice.
    runs = spark.createDataFrame([(1, "z", day[0]), (2, "m", day[1]), (3, "a", day[2]), (1, "b", day[3]), (3, "b", day[3]),
                                  (3, "b", day[3]), (9, "b", day[3])], "vec_id long, run_id string, indexed_at timestamp")
    vectors = spark.createDataFrame([(1, "v", "e", [2.0, 0.0]), (2, "v", "e", [0.0, 0.0]), (3, "v", "e", [-5.0, 0.0])],
                                    "vec_id long, video_id string, encoder string, embedding array<float>")
    rows = {r["run_id"]: (r["n_vectors"], r["previous_run_id"], r["drift"]) for r in trends.vector_drift(runs, vectors).collect()}
    assert rows == {"z": (1, None, None), "a": (1, "z", 2.0), "b": (2, "a", None)}


def test_sentiment(spark):
    # Comments made up for the test.
    cases = {"Love this song, so good": 1.0, "this is not good": -1.0, "not a bad song": 1.0, "最高！でも音が悪い": 0.0,
             "良くない": 0.0, "かわいくない": -1.0, "goodness": 0.0, "": 0.0, None: 0.0}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r["t"]: r["s"] for r in df.select("t", sentiment_score("t").alias("s")).collect()} == cases


def test_rejects_of_a_rerun_replace_only_that_run(spark, scratch):
    def landed(*rows):
        return spark.createDataFrame([{"run_id": run, "video_id": key, "published_at": at, "landed_at": dt.datetime(2025, 1, 1)}
                                      for run, key, at in rows], landed_schema(VIDEO))

    def reasons(df):
        return sorted((r["run_id"], r["reason"]) for r in df.collect())

    good = "2025-01-01T00:00:00Z"
    first = landed(("007", None, None), ("007", "a", good), ("8", "a", None), ("8", "b", ""), ("8", "b", ""))
    stored = store_rejects(spark, first, VIDEO, scratch)
    assert reasons(stored) == [("007", "missing_key"), ("8", "bad_timestamp"), ("8", "bad_timestamp"), ("8", "missing_timestamp")]
    assert reasons(store_rejects(spark, landed(("8", "a", good)), VIDEO, scratch)) == [("007", "missing_key")]
