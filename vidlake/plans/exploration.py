"""Exploration jobs over the current view: joins, rankings, profiles and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import clean_light
from vidlake.operators import profile as P
from vidlake.operators.curate import filter_hits
from vidlake.operators.dedup import first_per_group
from vidlake.operators.joins import count_children, join_comments, without_children
from vidlake.plans.curation import (
    CURRENT_CHANNELS_SQL,
    CURRENT_COMMENTS_SQL,
    CURRENT_VIDEOS_SQL,
    current_channels,
    current_comments,
    current_videos,
)

COUNTERS = ["view_count", "like_count", "comment_count", "total_seconds"]
JOINED_COUNTERS = ["view_count", "like_count_x", "comment_count", "total_seconds", "like_count_y"]


def video_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current video with its current comments; videos without comments kept once."""
    return join_comments(current_videos(spark, tables_dir), current_comments(spark, tables_dir))


def videos_without_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current videos for which no current comment was collected."""
    out = without_children(current_videos(spark, tables_dir), current_comments(spark, tables_dir))
    return out.select("video_id", "title", "view_count", "comment_count", "channel_id")


def top_commented_videos(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` videos with the most collected comments, once curated."""
    counted = count_children(current_videos(spark, tables_dir), current_comments(spark, tables_dir),
                             "video_id", "n_comments")
    out = P.ranked(counted, [F.col("n_comments").desc(), F.col("video_id").asc()], n)
    return out.select("rank", "video_id", "title", "total_seconds", "view_count",
                      F.col("n_comments").cast("long").alias("n_comments"))


def top_videos_per_channel(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most-viewed current videos of each channel (null channel is its own group)."""
    videos = current_videos(spark, tables_dir)
    out = first_per_group(videos, ["channel_id"],
                          [F.col("view_count").desc_nulls_last(), F.col("video_id").asc()],
                          k, rank_col="rank")
    return out.select("channel_id", F.col("rank").cast("int"), "video_id", "title", "view_count")


def popular_videos(spark: SparkSession, tables_dir: str, minimum: int = 400000) -> DataFrame:
    """Current videos with at least ``minimum`` likes."""
    return filter_hits(current_videos(spark, tables_dir), "like_count", minimum).select(
        "video_id", "title", "like_count", "view_count")


def describe_video_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the video counters."""
    return P.describe(current_videos(spark, tables_dir), COUNTERS)


def approx_describe_video_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles, for tables too large to sort."""
    return P.describe(current_videos(spark, tables_dir), COUNTERS, approx=True)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share of every column of the joined video-comment rows."""
    return P.null_profile(video_comments(spark, tables_dir))


def _videos_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current videos with ``joined_rows``, their number of rows once joined with comments (one at least)."""
    videos = current_videos(spark, tables_dir).withColumnRenamed("like_count", "like_count_x")
    counted = count_children(videos, current_comments(spark, tables_dir), "video_id", "joined_rows")
    return counted.withColumn("joined_rows", F.greatest("joined_rows", F.lit(1)))


def counter_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of counters on the joined rows (a video counts once per comment)."""
    likes = current_comments(spark, tables_dir).withColumnRenamed("like_count", "like_count_y").join(
        current_videos(spark, tables_dir).select("video_id"), "video_id", "left_semi")
    return P.histogram(_videos_by_weight(spark, tables_dir), JOINED_COUNTERS[:4], bins, weight="joined_rows").unionByName(
        P.histogram(likes, JOINED_COUNTERS[4:], bins))


def pair_density(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """2-D bin counts of every pair of log-scaled counters on the joined rows."""
    return P.pair_density(_videos_by_weight(spark, tables_dir), JOINED_COUNTERS[:4], bins, weight="joined_rows")


def log_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of log-scaled counters on the joined rows."""
    return P.correlation_matrix(video_comments(spark, tables_dir), JOINED_COUNTERS)


def title_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, the first known counters (smallest video id first); repeated titles merge."""
    out = P.first_known_by(current_videos(spark, tables_dir), "title",
                           ["view_count", "comment_count", "like_count", "total_seconds"],
                           "video_id", count_name="n_videos")
    return out.select("title", "view_count", "comment_count", "like_count", "total_seconds",
                      F.col("n_videos").cast("long"))


def top_titles_by_comments(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most declared comments."""
    out = P.ranked(title_summary(spark, tables_dir),
                   [F.col("comment_count").desc_nulls_last(), F.col("title").asc()], n)
    return out.select("rank", "title", "view_count", "comment_count", "like_count", "total_seconds")


def reconcile_video_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current channel's declared video count against current videos held."""
    return P.reconcile_counts(current_channels(spark, tables_dir), current_videos(spark, tables_dir),
                              "channel_id", "video_count")


def reconcile_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current video's declared comment count against current comments held."""
    return P.reconcile_counts(current_videos(spark, tables_dir), current_comments(spark, tables_dir),
                              "video_id", "comment_count")


def comment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per video and the code-point lengths of their text."""
    return P.text_length_profile(current_comments(spark, tables_dir), "video_id", "text_display")


def blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank comment texts before and after light cleaning."""
    comments = current_comments(spark, tables_dir)
    raw = P.blank_profile(comments, "text_display", "raw")
    cleaned = P.blank_profile(comments.select(clean_light("text_display").alias("clean_text")),
                              "clean_text", "cleaned")
    return raw.unionByName(cleaned)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the landed tables.

_CH, _CC, _CV = CURRENT_CHANNELS_SQL, CURRENT_COMMENTS_SQL, CURRENT_VIDEOS_SQL

VIDEO_COMMENTS_SQL = f"""
SELECT v.video_id, v.title, v.published_at AS published_at_x, v.view_count, v.like_count AS like_count_x,
       v.comment_count, v.duration, v.tags, v.channel_id, v.total_seconds, c.comment_id,
       c.author_display_name, c.published_at AS published_at_y, c.text_display, c.like_count AS like_count_y
FROM ({_CV}) v LEFT JOIN ({_CC}) c ON v.video_id = c.video_id"""
VIDEOS_WITHOUT_COMMENTS_SQL = f"""
SELECT video_id, title, view_count, comment_count, channel_id FROM ({_CV}) v
WHERE NOT EXISTS (SELECT 1 FROM ({_CC}) c WHERE c.video_id = v.video_id)"""
TOP_COMMENTED_VIDEOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, video_id) AS INTEGER) AS rank, video_id, title,
       total_seconds, view_count, n_comments
FROM (SELECT v.video_id, v.title, v.total_seconds, v.view_count, count(c.comment_id) AS n_comments
      FROM ({_CV}) v LEFT JOIN ({_CC}) c ON c.video_id = v.video_id
      GROUP BY ALL) ORDER BY rank LIMIT 10"""
TOP_VIDEOS_PER_CHANNEL_SQL = f"""
SELECT channel_id, rank, video_id, title, view_count FROM (
  SELECT channel_id, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC NULLS LAST,
         video_id) AS INTEGER) AS rank, video_id, title, view_count FROM ({_CV})) WHERE rank <= 100"""
POPULAR_VIDEOS_SQL = f"SELECT video_id, title, like_count, view_count FROM ({_CV}) WHERE like_count >= 400000"
DESCRIBE_VIDEO_COUNTERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM ({_CV})" for c in COUNTERS)
_JOINED_COLUMNS = ["video_id", "title", "published_at_x", "view_count", "like_count_x", "comment_count",
                   "duration", "tags", "channel_id", "total_seconds", "comment_id", "author_display_name",
                   "published_at_y", "text_display", "like_count_y"]
NULL_PROFILE_SQL = f"""
WITH j AS ({VIDEO_COMMENTS_SQL}),
p AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM j"
    for c in _JOINED_COLUMNS)})
SELECT column_name, null_count, null_share,
       CAST(row_number() OVER (ORDER BY null_share DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM p"""


def _bin_sql(x: str, lo: str, hi: str, bins: int) -> str:
    return (f"CAST(CASE WHEN {hi} = {lo} THEN 1 ELSE least({bins}, floor(({x} - {lo}) / ({hi} - {lo}) * {bins}) + 1) "
            f"END AS INTEGER)")


COUNTER_HISTOGRAM_SQL = f"""
WITH j AS ({VIDEO_COMMENTS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM j WHERE {c} IS NOT NULL"
                          for c in JOINED_COUNTERS)}),
b AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name),
x AS (SELECT l.column_name, {_bin_sql('value', 'lo', 'hi', 30)} AS bin, lo, hi FROM l JOIN b USING (column_name))
SELECT column_name, bin, lo + (bin - 1) * ((hi - lo) / 30) AS lower, lo + bin * ((hi - lo) / 30) AS upper,
       count(*) AS n FROM x GROUP BY column_name, bin, lo, hi"""


def _log_sql(c: str) -> str:
    return f"ln(1 + CAST(nullif({c}, 0) AS DOUBLE))"


_PAIR_COLS = JOINED_COUNTERS[:4]
PAIR_DENSITY_SQL = f"""
WITH j AS (SELECT {", ".join(f"{_log_sql(c)} AS {c}" for c in _PAIR_COLS)} FROM ({VIDEO_COMMENTS_SQL})),
s AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _PAIR_COLS)} FROM j)
{" UNION ALL ".join(
    f"SELECT '{x}' AS x_column, '{y}' AS y_column, {_bin_sql(x, 'lo_' + x, 'hi_' + x, 10)} AS x_bin, "
    f"{_bin_sql(y, 'lo_' + y, 'hi_' + y, 10)} AS y_bin, count(*) AS n FROM j, s "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY ALL"
    for i, x in enumerate(_PAIR_COLS) for y in _PAIR_COLS[i + 1:])}"""
LOG_CORRELATION_SQL = f"""
WITH j AS (SELECT {", ".join(f"{_log_sql(c)} AS {c}" for c in JOINED_COUNTERS)} FROM ({VIDEO_COMMENTS_SQL}))
{" UNION ALL ".join(
    f"SELECT '{x}' AS x_column, '{y}' AS y_column, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n_pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
    f"AND stddev_samp({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND stddev_samp({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
    f"THEN {'1.0' if x == y else f'greatest(-1.0, least(1.0, corr({x}, {y})))'} END AS correlation FROM j"
    for x in JOINED_COUNTERS for y in JOINED_COUNTERS)}"""
TITLE_SUMMARY_SQL = f"""
SELECT title, {", ".join(f"arg_min({c}, video_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                         for c in ("view_count", "comment_count", "like_count", "total_seconds"))},
       count(*) AS n_videos
FROM ({_CV}) WHERE title IS NOT NULL GROUP BY title"""
TOP_TITLES_BY_COMMENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY comment_count DESC NULLS LAST, title) AS INTEGER) AS rank, title,
       view_count, comment_count, like_count, total_seconds
FROM ({TITLE_SUMMARY_SQL}) ORDER BY rank LIMIT 10"""
RECONCILE_VIDEO_COUNTS_SQL = f"""
SELECT c.channel_id, c.video_count AS declared, count(v.video_id) AS held,
       count(v.video_id) - c.video_count AS difference
FROM ({_CH}) c LEFT JOIN ({_CV}) v ON v.channel_id = c.channel_id GROUP BY c.channel_id, c.video_count"""
RECONCILE_COMMENT_COUNTS_SQL = f"""
SELECT v.video_id, v.comment_count AS declared, count(c.comment_id) AS held,
       count(c.comment_id) - v.comment_count AS difference
FROM ({_CV}) v LEFT JOIN ({_CC}) c ON c.video_id = v.video_id GROUP BY v.video_id, v.comment_count"""
COMMENT_DISTRIBUTION_SQL = f"""
SELECT video_id, count(*) AS n_comments, count(text_display) AS n_with_text,
       avg(length(text_display)) AS avg_chars, min(length(text_display)) AS min_chars,
       max(length(text_display)) AS max_chars
FROM ({_CC}) WHERE video_id IS NOT NULL GROUP BY video_id"""
