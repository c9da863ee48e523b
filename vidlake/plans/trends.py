"""Week-to-week jobs: the channel mart, growth of videos, rising terms, moving topics and sentiment."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions.sentiment import sentiment_score
from vidlake.functions.text import clean_strict
from vidlake.functions.vector import dot, l2_norm, l2_normalize
from vidlake.operators import terms as TM
from vidlake.operators.curate import current_from_raw, curate
from vidlake.operators.dedup import first_per_group
from vidlake.operators.runs import gain, run_starts, with_previous
from vidlake.operators.vectors import drop_zero
from vidlake.plans.curation import (
    CURATED_CHANNELS_SQL,
    CURATED_COMMENTS_SQL,
    CURATED_VIDEOS_SQL,
    CURRENT_VIDEOS_SQL,
    current_comments,
    raw,
)
from vidlake.schemas import CHANNEL, COMMENT, VIDEO
from vidlake.session import work_dir
from vidlake.sources.landed import register_tables, write_runs
from vidlake.sources.tables import read_table

# Centres shorter than this are zero but for rounding, and have no direction.
NO_DIRECTION = 1e-12


def channel_weeks(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Each channel's audience, videos, engagement and collected comments per run, from landed rows.

    Comments count for the channel that their video has now, also where the run
    does not hold the video.  Null counters add nothing.
    """
    weeks = with_previous(curate(channels, CHANNEL), run_starts(channels), ["channel_id"], {"_before": "subscriber_count"})
    engagement = curate(videos, VIDEO).groupBy("run_id", "channel_id").agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum("view_count").alias("video_views"), F.sum("like_count").alias("video_likes"))
    # Counted per video first, so that a hot video is one row a run when it meets its channel.
    per_video = curate(comments, COMMENT).groupBy("run_id", "video_id").agg(F.count(F.lit(1)).alias("n"))
    collected = per_video.join(current_from_raw(videos, VIDEO).select("video_id", "channel_id"), "video_id").groupBy(
        "run_id", "channel_id").agg(F.sum("n").alias("n_comments"))
    out = weeks.join(engagement, ["run_id", "channel_id"], "left").join(collected, ["run_id", "channel_id"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_videos", "video_views", "video_likes", "n_comments")]
    return out.select("run_id", "channel_id", "channel_name", "subscriber_count",
                      gain("subscriber_count", "_before").alias("new_subscribers"), "total_views", *counts)


def write_channel_mart(spark: SparkSession, mart: DataFrame, base: str, run_ids: Iterable[str] | None = None) -> DataFrame:
    """Write the mart by run under ``base``, register it as ``channel_weekly_mart`` and return what was written.

    Runs named in ``run_ids`` that have no rows end up empty.
    """
    path = write_runs(mart, f"{base}/channel_weekly_mart", run_ids)
    register_tables(spark, {"channel_weekly_mart": path})
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def channel_weekly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly reporting mart: one row per run and channel, written and registered for SQL."""
    landed = [raw(spark, tables_dir, e) for e in (CHANNEL, VIDEO, COMMENT)]
    runs = [r["run_id"] for r in landed[0].select("run_id").distinct().collect() if r["run_id"] is not None]
    return write_channel_mart(spark, channel_weeks(*landed), work_dir(spark, "marts"), runs)


def video_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, likes and comments that every video gained since the last run that holds it."""
    landed = raw(spark, tables_dir, VIDEO)
    counters = {"new_views": "view_count", "new_likes": "like_count", "new_comments": "comment_count"}
    rows = with_previous(curate(landed, VIDEO), run_starts(landed), ["video_id"],
                         {"previous_run_id": "run_id"} | {f"_{c}": c for c in counters.values()})
    return rows.select("run_id", "video_id", "title", "channel_id", "previous_run_id",
                       *[gain(c, f"_{c}").alias(name) for name, c in counters.items()])


def week_of(instant: Column | str) -> Column:
    """The Monday of an instant's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(instant) / 86400)
    # Day 0, 1 January 1970, was a Thursday.
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_trending_terms(spark: SparkSession, tables_dir: str, n: int = 30, stopwords=TM.DEFAULT_STOPWORDS) -> DataFrame:
    """Per week, the ``n`` terms whose occurrences in comments rose most over the week before."""
    texts = current_comments(spark, tables_dir).select(
        week_of("published_at").alias("week"), clean_strict("text_display").alias("clean_text"))
    found = TM.terms(texts, "week", "clean_text").filter(~F.col("term").isin(list(stopwords)))
    counts = found.groupBy("week", "term").agg(F.count(F.lit(1)).alias("n_occurrences"))
    weeks = Window.partitionBy("term").orderBy("week")
    before = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("n_occurrences").over(weeks))
    rose = counts.withColumn("n_before", F.coalesce(before, F.lit(0)))
    rose = rose.withColumn("gain", F.col("n_occurrences") - F.col("n_before")).filter("gain > 0")
    best = first_per_group(rose, ["week"], [F.col("gain").desc(), F.col("n_occurrences").desc(), F.col("term").asc()],
                           n, rank_col="rank")
    return best.select("week", F.col("rank").cast("int"), "term", "n_occurrences", "n_before", "gain")


def vector_drift(runs: DataFrame, vectors: DataFrame) -> DataFrame:
    """How far the centre of each video's vectors moves between the runs that hold it.

    ``runs`` names the vectors that each run held.  A centre is the mean of unit
    vectors; only vectors of one encoder and length are compared.  ``drift`` is 1
    minus the cosine similarity to the centre in the latest earlier run.
    """
    group = ["video_id", "encoder", "dim"]
    held = runs.select("run_id", "vec_id").distinct()
    units = drop_zero(vectors).select("vec_id", "video_id", "encoder", F.size("embedding").alias("dim"),
                                      array_to_vector(l2_normalize("embedding")).alias("unit"))
    centres = held.join(units, "vec_id").groupBy("run_id", *group).agg(
        F.count(F.lit(1)).alias("n_vectors"), vector_to_array(Summarizer.mean(F.col("unit"))).alias("centre"))
    centres = centres.withColumn("length", l2_norm("centre"))
    rows = with_previous(centres, run_starts(runs, "indexed_at"), group,
                         {"previous_run_id": "run_id", "_centre": "centre", "_length": "length"})
    likeness = dot("centre", "_centre") / (F.col("length") * F.col("_length"))
    drift = F.when((F.col("length") > NO_DIRECTION) & (F.col("_length") > NO_DIRECTION),
                   F.round(1 - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), likeness)), 6))
    return rows.select("run_id", *group, "n_vectors", "previous_run_id", drift.alias("drift"))


def comment_vector_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each video's comment vectors moved since the last run that held some, to watch topics shift."""
    return vector_drift(read_table(spark, tables_dir, "vector_runs"), read_table(spark, tables_dir, "comment_vectors"))


def judged_comments(comments: DataFrame) -> DataFrame:
    """(comment_id, video_id, published_at, score, sentiment) for every comment; see ``sentiment_score``."""
    score = sentiment_score("text_display")
    rows = comments.select("comment_id", "video_id", "published_at", score.alias("score"))
    return rows.withColumn("sentiment", F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative")
                           .otherwise("neutral"))


def comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral current comments and their mean score, per video and week."""
    rows = judged_comments(current_comments(spark, tables_dir)).filter("video_id is not null")
    return rows.groupBy("video_id", week_of("published_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        *[F.count_if(F.col("sentiment") == s).alias(f"n_{s}") for s in ("positive", "negative", "neutral")],
        F.avg("score").alias("mean_score"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the landed tables.

CHANNEL_WEEKLY_MART_SQL = f"""
WITH starts AS (SELECT run_id, min(landed_at) AS t FROM raw_channels GROUP BY run_id),
ch AS (SELECT c.*, lag(subscriber_count) OVER (PARTITION BY channel_id ORDER BY t, run_id) AS before
       FROM ({CURATED_CHANNELS_SQL}) c JOIN starts USING (run_id)),
v AS (SELECT run_id, channel_id, count(*) AS n, sum(view_count) AS views, sum(like_count) AS likes
      FROM ({CURATED_VIDEOS_SQL}) GROUP BY ALL),
m AS (SELECT c.run_id, v.channel_id, count(*) AS n FROM ({CURATED_COMMENTS_SQL}) c
      JOIN ({CURRENT_VIDEOS_SQL}) v ON v.video_id = c.video_id GROUP BY ALL)
SELECT ch.run_id, ch.channel_id, channel_name, subscriber_count, subscriber_count - before AS new_subscribers,
       total_views, coalesce(v.n, 0) AS n_videos, CAST(coalesce(views, 0) AS BIGINT) AS video_views,
       CAST(coalesce(likes, 0) AS BIGINT) AS video_likes, coalesce(m.n, 0) AS n_comments
FROM ch LEFT JOIN v ON v.run_id = ch.run_id AND v.channel_id = ch.channel_id
LEFT JOIN m ON m.run_id = ch.run_id AND m.channel_id = ch.channel_id"""
VIDEO_GROWTH_SQL = f"""
WITH starts AS (SELECT run_id, min(landed_at) AS t FROM raw_videos GROUP BY run_id)
SELECT run_id, video_id, title, channel_id, lag(run_id) OVER w AS previous_run_id,
       view_count - lag(view_count) OVER w AS new_views, like_count - lag(like_count) OVER w AS new_likes,
       comment_count - lag(comment_count) OVER w AS new_comments
FROM ({CURATED_VIDEOS_SQL}) JOIN starts USING (run_id) WINDOW w AS (PARTITION BY video_id ORDER BY t, run_id)"""
COMMENT_VECTOR_DRIFT_SQL = """
WITH starts AS (SELECT run_id, min(indexed_at) AS t FROM vector_runs GROUP BY run_id),
e AS (SELECT vec_id, video_id, encoder, len(embedding) AS dim, CAST(embedding AS DOUBLE[]) AS v,
             sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS norm
      FROM comment_vectors WHERE embedding IS NOT NULL),
held AS (SELECT r.run_id, e.* FROM (SELECT DISTINCT run_id, vec_id FROM vector_runs) r JOIN e USING (vec_id) WHERE norm > 0),
cells AS (SELECT run_id, video_id, encoder, dim, vec_id, unnest(v) / norm AS x, unnest(range(dim)) AS pos FROM held),
means AS (SELECT run_id, video_id, encoder, dim, pos, count(*) AS n, avg(x) AS m FROM cells GROUP BY ALL),
c AS (SELECT run_id, video_id, encoder, dim, max(n) AS n, list(m ORDER BY pos) AS m FROM means GROUP BY ALL),
p AS (SELECT c.*, lag(run_id) OVER w AS previous, lag(m) OVER w AS before FROM c JOIN starts USING (run_id)
      WINDOW w AS (PARTITION BY video_id, encoder, dim ORDER BY t, run_id))
SELECT run_id, video_id, encoder, CAST(dim AS INTEGER) AS dim, n AS n_vectors, previous AS previous_run_id,
       CASE WHEN previous IS NOT NULL THEN round(1 - greatest(-1, least(1, list_dot_product(m, before) / nullif(
         sqrt(list_dot_product(m, m)) * sqrt(list_dot_product(before, before)), 0))), 6) END AS drift FROM p"""
