"""Ingestion jobs: landed response pages to raw entity tables, and the weekly run.

The weekly run is: flatten a run's pages into channel, video and comment rows;
write them as raw JSON Lines; curate each entity from the written files; check
the curated rows; write curated Parquet and the quality report; register the
curated tables for SQL; report per run and entity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators import pages as PG
from vidlake.plans.curation import (
    CURATED_CHANNELS_SQL,
    CURATED_COMMENTS_SQL,
    CURATED_VIDEOS_SQL,
    quality_report_sql,
)
from vidlake.operators.curate import curate
from vidlake.operators.dedup import union_all
from vidlake.operators.quality import QualityGateError, evaluate_entity, verdict
from vidlake.schemas import CHANNEL, COMMENT, ENTITIES, VIDEO
from vidlake.session import work_dir
from vidlake.sources.landed import (
    read_raw,
    read_curated,
    register_tables,
    write_curated,
    write_quality_report,
    write_raw,
)
from vidlake.sources.tables import read_table


def flatten_channel_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One channel record per item of every landed channel page."""
    return PG.flatten_channels(read_table(spark, tables_dir, "channel_pages"))


def list_upload_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids on each channel's uploads playlist pages, run by run."""
    return PG.upload_ids(flatten_channel_pages(spark, tables_dir),
                         read_table(spark, tables_dir, "playlist_pages"))


def flatten_video_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw video columns per item of every landed video page."""
    return PG.flatten_videos(read_table(spark, tables_dir, "video_pages"))


def flatten_comment_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level comment records per item of every landed comment page, in relevance order."""
    return PG.flatten_comments(read_table(spark, tables_dir, "comment_pages"))


def lookup_listed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of videos that a channel's uploads playlist lists in the same run."""
    return PG.lookup_videos(flatten_video_pages(spark, tables_dir), list_upload_ids(spark, tables_dir))


def comments_of_top_videos(spark: SparkSession, tables_dir: str, k: int = 100,
                           cap: int = 100) -> DataFrame:
    """Per run and channel, the first ``cap`` comments of each of the ``k`` most-viewed videos."""
    return PG.comments_of_top_videos(lookup_listed_videos(spark, tables_dir),
                                     flatten_comment_pages(spark, tables_dir), k, cap)


def cap_comments_per_video(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """At most ``cap`` (and at most one page of 100) comments per video and run."""
    return PG.cap_comments(flatten_comment_pages(spark, tables_dir), cap)


UNION_COLUMNS = ["source", "run_id", "video_id", "comment_id", "author_display_name", "published_at",
                 "text_display", "like_count", "landed_at", "page_id", "relevance_rank"]


def union_comment_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows of the landed files and of the flattened pages, stacked by column name."""
    files = read_table(spark, tables_dir, "raw_comments").withColumn("source", F.lit("file"))
    pages = flatten_comment_pages(spark, tables_dir).withColumn("source", F.lit("page"))
    return union_all(files, pages).select(*UNION_COLUMNS)


# ---------------------------------------------------------------------------
# The weekly job

RAW_VIDEO_COLUMNS = ["run_id", "video_id", "title", "published_at", "view_count", "like_count",
                     "comment_count", "duration", "tags", "channel_id"]
RAW_CHANNEL_COLUMNS = ["run_id", "channel_id", "channel_name", "published_at", "subscriber_count",
                       "total_views", "video_count"]
RAW_COMMENT_COLUMNS = ["run_id", "video_id", "comment_id", "author_display_name", "published_at",
                       "text_display", "like_count"]


def raw_tables(channel_pages: DataFrame, playlist_pages: DataFrame, video_pages: DataFrame,
               comment_pages: DataFrame, k: int = 100, cap: int = 100) -> dict[str, DataFrame]:
    """The three raw entity tables of the runs in ``channel_pages``."""
    runs = channel_pages.select("run_id").distinct()
    channels = PG.flatten_channels(channel_pages)
    videos = PG.lookup_videos(PG.flatten_videos(video_pages.join(runs, "run_id", "left_semi")),
                              PG.upload_ids(channels, playlist_pages))
    comments = PG.comments_of_top_videos(
        videos, PG.flatten_comments(comment_pages.join(runs, "run_id", "left_semi")), k, cap)
    return {
        CHANNEL.name: channels.select(*RAW_CHANNEL_COLUMNS),
        VIDEO.name: videos.select(*RAW_VIDEO_COLUMNS),
        COMMENT.name: comments.select(*RAW_COMMENT_COLUMNS),
    }


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, tables_dir, t) for t in
                 ("channel_pages", "playlist_pages", "video_pages", "comment_pages"))


def _run_entity_grid(runs: DataFrame) -> DataFrame:
    entities = F.array(*[F.lit(e) for e in ENTITIES])
    return runs.select("run_id", F.explode(entities).alias("entity"))


def ingest(spark: SparkSession, pages: tuple[DataFrame, ...], base: str) -> tuple[dict, DataFrame]:
    """Write the raw tables of every run in the channel pages; returns the manifest and row counts."""
    tables = raw_tables(*pages)
    manifest = write_raw(tables, base, [r["run_id"] for r in pages[0].select("run_id").distinct().collect() if r["run_id"]])
    counts = []
    for name, path in manifest["paths"].items():
        written = read_raw(spark, path, ENTITIES[name], with_run=False).filter(F.col("run_id").isin(manifest["run_ids"]))
        counts.append(written.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
                      .withColumn("entity", F.lit(name)))
    runs = pages[0].select("run_id").distinct()
    report = _run_entity_grid(runs).join(reduce(DataFrame.unionByName, counts), ["run_id", "entity"], "left")
    report = report.select("run_id", "entity", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    return manifest, report


def ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every run of landed pages into raw JSON Lines; rows written per run and entity."""
    base = work_dir(spark, "ingest")
    _, report = ingest(spark, _pages(spark, tables_dir), base)
    return report


def _landed_runs(spark: SparkSession, base: str, entity) -> DataFrame:
    landed = read_raw(spark, f"{base}/raw/{entity.name}", entity, with_run=False)
    if "run_id" not in landed.columns:
        landed = landed.withColumn("run_id", F.lit(None).cast("string"))
    return landed


def curate_runs(spark: SparkSession, base: str, on_failure: str = "report",
                table_prefix: str = "curated_", runs: DataFrame | None = None) -> DataFrame:
    """Curate the raw tables under ``base``, check them and write curated Parquet and reports.

    Returns the quality report.  ``runs`` (a run_id column) names the runs to
    curate, also those for which an entity received no rows; other runs are
    neither read nor written.  By default it is all runs in the raw files.  With
    ``on_failure="raise"`` nothing is curated if a rule of any entity fails:
    the report is stored and ``QualityGateError`` points to it.  By default
    failures are only reported.
    """
    reports = []
    registered = {}
    curated = {}
    given = None if runs is None else [r["run_id"] for r in runs.select("run_id").distinct().collect() if r["run_id"]]
    for entity in ENTITIES.values():
        landed = _landed_runs(spark, base, entity)
        if runs is not None:
            landed = landed.filter(F.col("run_id").isin(given))
        entity_runs = runs if runs is not None else landed.select("run_id").distinct()
        curated[entity.name] = curate(landed, entity), entity_runs
    if on_failure == "raise":
        checked = reduce(DataFrame.unionByName, [
            evaluate_entity(rows, ENTITIES[name], entity_runs) for name, (rows, entity_runs) in curated.items()])
        path = write_quality_report(checked, base)
        named = None if runs is None else runs.select("run_id").distinct()
        stored = spark.read.schema(checked.schema).parquet(path)
        stored = stored if named is None else stored.join(named, "run_id", "left_semi")
        failing = stored.filter(~F.col("passed")).select("run_id", "entity").distinct().count()
        if failing:
            raise QualityGateError(f"rules fail for {failing} runs and entities; see {path}")
    for entity in ENTITIES.values():
        rows, entity_runs = curated[entity.name]
        path = write_curated(rows, base, entity, given)
        written = read_curated(spark, path, entity)
        if runs is not None:
            written = written.filter(F.col("run_id").isin(given))
        reports.append(evaluate_entity(written, entity, entity_runs))
        registered[f"{table_prefix}{entity.name}s"] = path
    report = reduce(DataFrame.unionByName, reports)
    write_quality_report(report, base)
    register_tables(spark, registered)
    stored = spark.read.schema(report.schema).parquet(f"{base}/quality")
    return stored if runs is None else stored.join(runs.select("run_id").distinct(), "run_id", "left_semi")


def weekly_run(spark: SparkSession, pages: tuple[DataFrame, ...], base: str,
               on_failure: str = "report") -> DataFrame:
    """Ingest, curate, check and report: one row per run and entity."""
    manifest, ingested = ingest(spark, pages, base)
    report = curate_runs(spark, base, on_failure, runs=pages[0].select("run_id").distinct())
    failed = report.groupBy("run_id", "entity").agg(F.count_if(~F.col("passed")).alias("failed_rules"))
    curated = []
    for entity in ENTITIES.values():
        curated.append(read_curated(spark, f"{base}/curated/{entity.name}", entity)
                       .filter(F.col("run_id").isin(manifest["run_ids"])).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_curated"))
                       .withColumn("entity", F.lit(entity.name)))
    out = (ingested.withColumnRenamed("n_rows", "n_raw")
           .join(reduce(DataFrame.unionByName, curated), ["run_id", "entity"], "left")
           .join(failed, ["run_id", "entity"], "left"))
    out = out.select("run_id", "entity", "n_raw",
                     F.coalesce("n_curated", F.lit(0)).cast("long").alias("n_curated"),
                     F.col("failed_rules").cast("long"))
    return out.withColumn("passed", F.col("failed_rules") == 0)


def scheduled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly job over every landed run: counts, failed rules and verdict per run and entity."""
    return weekly_run(spark, _pages(spark, tables_dir), work_dir(spark, "weekly"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the landed tables.

def _whole_sql(x: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END, 0)"


FLATTEN_CHANNEL_PAGES_SQL = f"""
SELECT run_id, page_id, CAST(item_no AS INTEGER) AS item_no, item.id AS channel_id,
       item.snippet.title AS channel_name, item.snippet.publishedAt AS published_at,
       {_whole_sql('item.statistics.subscriberCount')} AS subscriber_count,
       {_whole_sql('item.statistics.viewCount')} AS total_views,
       {_whole_sql('item.statistics.videoCount')} AS video_count,
       item.contentDetails.relatedPlaylists.uploads AS uploads_playlist_id
FROM (SELECT run_id, page_id, unnest(items) AS item, unnest(range(len(items))) AS item_no FROM channel_pages)"""
LIST_UPLOAD_IDS_SQL = f"""
WITH ch AS (SELECT run_id, uploads_playlist_id AS playlist_id, min(channel_id) AS channel_id
            FROM ({FLATTEN_CHANNEL_PAGES_SQL}) WHERE uploads_playlist_id IS NOT NULL GROUP BY ALL),
pl AS (SELECT run_id, request_playlist_id AS playlist_id, page_id, CAST(position AS INTEGER) AS position,
              item.contentDetails.videoId AS video_id
       FROM (SELECT run_id, request_playlist_id, page_id, unnest(items) AS item,
                    unnest(range(len(items))) AS position FROM playlist_pages))
SELECT pl.run_id, ch.channel_id, pl.playlist_id, pl.page_id, pl.position, pl.video_id
FROM pl JOIN ch ON pl.run_id = ch.run_id AND pl.playlist_id = ch.playlist_id WHERE pl.video_id IS NOT NULL"""
FLATTEN_VIDEO_PAGES_SQL = f"""
SELECT run_id, page_id, item.id AS video_id, item.snippet.title AS title,
       item.snippet.publishedAt AS published_at,
       {_whole_sql('item.statistics.viewCount')} AS view_count,
       {_whole_sql('item.statistics.likeCount')} AS like_count,
       {_whole_sql('item.statistics.commentCount')} AS comment_count,
       item.contentDetails.duration AS duration,
       coalesce(array_to_string(item.snippet.tags, ','), '') AS tags
FROM (SELECT run_id, page_id, unnest(items) AS item FROM video_pages)"""
FLATTEN_COMMENT_PAGES_SQL = """
SELECT run_id, page_id, CAST(pos + 1 AS INTEGER) AS relevance_rank, request_video_id AS video_id,
       item.id AS comment_id, item.snippet.topLevelComment.snippet.authorDisplayName AS author_display_name,
       item.snippet.topLevelComment.snippet.publishedAt AS published_at,
       item.snippet.topLevelComment.snippet.textDisplay AS text_display,
       item.snippet.topLevelComment.snippet.likeCount AS like_count
FROM (SELECT run_id, page_id, request_video_id, unnest(items) AS item, unnest(range(len(items))) AS pos
      FROM comment_pages)"""
LOOKUP_LISTED_VIDEOS_SQL = f"""
SELECT v.*, l.channel_id FROM ({FLATTEN_VIDEO_PAGES_SQL}) v
JOIN (SELECT run_id, video_id, min(channel_id) AS channel_id FROM ({LIST_UPLOAD_IDS_SQL}) GROUP BY ALL) l
  ON v.run_id = l.run_id AND v.video_id = l.video_id"""
_CAP_SQL = """
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, video_id
  ORDER BY relevance_rank, page_id) AS _rn FROM ({src})) WHERE _rn <= {cap}"""
COMMENTS_OF_TOP_VIDEOS_SQL = _CAP_SQL.format(cap=100, src=f"""
SELECT c.* FROM ({FLATTEN_COMMENT_PAGES_SQL}) c WHERE EXISTS (
  SELECT 1 FROM (SELECT run_id, video_id, row_number() OVER (PARTITION BY run_id, channel_id
                 ORDER BY view_count DESC NULLS LAST, video_id) AS r
                 FROM (SELECT run_id, channel_id, video_id, max(view_count) AS view_count
                       FROM ({LOOKUP_LISTED_VIDEOS_SQL}) GROUP BY ALL)) t
  WHERE t.r <= 100 AND t.run_id = c.run_id AND t.video_id = c.video_id)""")
CAP_COMMENTS_PER_VIDEO_SQL = _CAP_SQL.format(cap=100, src=FLATTEN_COMMENT_PAGES_SQL)
UNION_COMMENT_SOURCES_SQL = f"""
SELECT 'file' AS source, run_id, video_id, comment_id, author_display_name, published_at, text_display,
       like_count, landed_at, CAST(NULL AS BIGINT) AS page_id, CAST(NULL AS INTEGER) AS relevance_rank
FROM raw_comments
UNION ALL
SELECT 'page', run_id, video_id, comment_id, author_display_name, published_at, text_display, like_count,
       CAST(NULL AS TIMESTAMPTZ), page_id, relevance_rank FROM ({FLATTEN_COMMENT_PAGES_SQL})"""
INGEST_RUN_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM channel_pages),
counts AS (
  SELECT run_id, 'channel' AS entity, count(*) AS n FROM ({FLATTEN_CHANNEL_PAGES_SQL}) GROUP BY ALL
  UNION ALL SELECT run_id, 'video', count(*) FROM ({LOOKUP_LISTED_VIDEOS_SQL}) GROUP BY ALL
  UNION ALL SELECT run_id, 'comment', count(*) FROM ({COMMENTS_OF_TOP_VIDEOS_SQL}) GROUP BY ALL)
SELECT runs.run_id, e.entity, coalesce(counts.n, 0) AS n_rows
FROM runs CROSS JOIN (VALUES ('channel'), ('video'), ('comment')) e(entity)
LEFT JOIN counts ON counts.run_id = runs.run_id AND counts.entity = e.entity"""
SCHEDULED_RUN_SQL = f"""
WITH raw_channels AS (
  SELECT run_id, channel_id, channel_name, published_at, subscriber_count, total_views, video_count
  FROM ({FLATTEN_CHANNEL_PAGES_SQL})),
raw_videos AS (
  SELECT run_id, video_id, title, published_at, view_count, like_count, comment_count, duration, tags, channel_id
  FROM ({LOOKUP_LISTED_VIDEOS_SQL})),
raw_comments AS (
  SELECT run_id, video_id, comment_id, author_display_name, published_at, text_display, like_count
  FROM ({COMMENTS_OF_TOP_VIDEOS_SQL})),
runs AS (SELECT DISTINCT run_id FROM channel_pages),
report AS ({quality_report_sql(CURATED_VIDEOS_SQL, CURATED_CHANNELS_SQL, CURATED_COMMENTS_SQL, runs="runs")}),
failed AS (SELECT run_id, entity, count(*) FILTER (WHERE NOT passed) AS failed_rules FROM report GROUP BY ALL),
raw_n AS (SELECT run_id, 'channel' AS entity, count(*) AS n FROM raw_channels GROUP BY ALL
          UNION ALL SELECT run_id, 'video', count(*) FROM raw_videos GROUP BY ALL
          UNION ALL SELECT run_id, 'comment', count(*) FROM raw_comments GROUP BY ALL),
cur_n AS (SELECT run_id, 'channel' AS entity, count(*) AS n FROM ({CURATED_CHANNELS_SQL}) GROUP BY ALL
          UNION ALL SELECT run_id, 'video', count(*) FROM ({CURATED_VIDEOS_SQL}) GROUP BY ALL
          UNION ALL SELECT run_id, 'comment', count(*) FROM ({CURATED_COMMENTS_SQL}) GROUP BY ALL)
SELECT runs.run_id, e.entity, coalesce(raw_n.n, 0) AS n_raw, coalesce(cur_n.n, 0) AS n_curated,
       failed.failed_rules, failed.failed_rules = 0 AS passed
FROM runs CROSS JOIN (VALUES ('channel'), ('video'), ('comment')) e(entity)
LEFT JOIN raw_n ON raw_n.run_id = runs.run_id AND raw_n.entity = e.entity
LEFT JOIN cur_n ON cur_n.run_id = runs.run_id AND cur_n.entity = e.entity
LEFT JOIN failed ON failed.run_id = runs.run_id AND failed.entity = e.entity"""
