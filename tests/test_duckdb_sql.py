"""Every job stated in DuckDB SQL returns exactly the rows of that SQL at sf0.01."""

import duckdb
import pytest

from vidlake.plans import answering, curation, exploration, ingestion, retrieval, trends
from vidlake.testing import diff, duckdb_rows, register_views, spark_rows

TABLES = ["raw_comments", "raw_videos", "raw_channels", "channel_pages", "playlist_pages", "video_pages",
          "comment_pages", "comment_vectors", "vector_runs", "question_channels", "questions", "faq_responses", "chat_turns", "sheet_files"]

CASES = {
    "curate_videos": (curation.curate_videos, curation.CURATED_VIDEOS_SQL),
    "curate_channels": (curation.curate_channels, curation.CURATED_CHANNELS_SQL),
    "curate_comments": (curation.curate_comments, curation.CURATED_COMMENTS_SQL),
    "current_videos": (curation.current_videos, curation.CURRENT_VIDEOS_SQL),
    "current_comments": (curation.current_comments, curation.CURRENT_COMMENTS_SQL),
    "current_channels": (curation.current_channels, curation.CURRENT_CHANNELS_SQL),
    "video_durations": (curation.video_durations, curation.VIDEO_DURATIONS_SQL),
    "quality_report": (curation.quality_report, curation.QUALITY_REPORT_SQL),
    "raw_quality_report": (curation.raw_quality_report, curation.RAW_QUALITY_REPORT_SQL),
    "quality_verdict": (curation.quality_verdict, curation.QUALITY_VERDICT_SQL),
    "key_profile": (curation.key_profile, curation.KEY_PROFILE_SQL),
    "quarantine_rejects": (curation.quarantine_rejects, curation.QUARANTINE_REJECTS_SQL),
    "channel_weekly_mart": (trends.channel_weekly_mart, trends.CHANNEL_WEEKLY_MART_SQL),
    "video_growth": (trends.video_growth, trends.VIDEO_GROWTH_SQL),
    "comment_vector_drift": (trends.comment_vector_drift, trends.COMMENT_VECTOR_DRIFT_SQL),
    "video_comments": (exploration.video_comments, exploration.VIDEO_COMMENTS_SQL),
    "videos_without_comments": (exploration.videos_without_comments, exploration.VIDEOS_WITHOUT_COMMENTS_SQL),
    "top_commented_videos": (exploration.top_commented_videos, exploration.TOP_COMMENTED_VIDEOS_SQL),
    "top_videos_per_channel": (exploration.top_videos_per_channel, exploration.TOP_VIDEOS_PER_CHANNEL_SQL),
    "popular_videos": (exploration.popular_videos, exploration.POPULAR_VIDEOS_SQL),
    "describe_video_counters": (exploration.describe_video_counters, exploration.DESCRIBE_VIDEO_COUNTERS_SQL),
    "null_profile": (exploration.null_profile, exploration.NULL_PROFILE_SQL),
    "counter_histogram": (exploration.counter_histogram, exploration.COUNTER_HISTOGRAM_SQL),
    "pair_density": (exploration.pair_density, exploration.PAIR_DENSITY_SQL),
    "log_correlation": (exploration.log_correlation, exploration.LOG_CORRELATION_SQL),
    "title_summary": (exploration.title_summary, exploration.TITLE_SUMMARY_SQL),
    "top_titles_by_comments": (exploration.top_titles_by_comments, exploration.TOP_TITLES_BY_COMMENTS_SQL),
    "reconcile_video_counts": (exploration.reconcile_video_counts, exploration.RECONCILE_VIDEO_COUNTS_SQL),
    "reconcile_comment_counts": (exploration.reconcile_comment_counts, exploration.RECONCILE_COMMENT_COUNTS_SQL),
    "comment_distribution": (exploration.comment_distribution, exploration.COMMENT_DISTRIBUTION_SQL),
    "flatten_channel_pages": (ingestion.flatten_channel_pages, ingestion.FLATTEN_CHANNEL_PAGES_SQL),
    "list_upload_ids": (ingestion.list_upload_ids, ingestion.LIST_UPLOAD_IDS_SQL),
    "flatten_video_pages": (ingestion.flatten_video_pages, ingestion.FLATTEN_VIDEO_PAGES_SQL),
    "flatten_comment_pages": (ingestion.flatten_comment_pages, ingestion.FLATTEN_COMMENT_PAGES_SQL),
    "lookup_listed_videos": (ingestion.lookup_listed_videos, ingestion.LOOKUP_LISTED_VIDEOS_SQL),
    "comments_of_top_videos": (ingestion.comments_of_top_videos, ingestion.COMMENTS_OF_TOP_VIDEOS_SQL),
    "cap_comments_per_video": (ingestion.cap_comments_per_video, ingestion.CAP_COMMENTS_PER_VIDEO_SQL),
    "union_comment_sources": (ingestion.union_comment_sources, ingestion.UNION_COMMENT_SOURCES_SQL),
    "ingest_run": (ingestion.ingest_run, ingestion.INGEST_RUN_SQL),
    "scheduled_run": (ingestion.scheduled_run, ingestion.SCHEDULED_RUN_SQL),
    "distinct_comment_texts": (retrieval.distinct_comment_texts, retrieval.DISTINCT_COMMENT_TEXTS_SQL),
    "normalize_vectors": (retrieval.normalize_vectors, retrieval.NORMALIZE_VECTORS_SQL),
    "widen_vectors": (retrieval.widen_vectors, retrieval.WIDEN_VECTORS_SQL),
    "pack_vectors": (retrieval.pack_vectors, retrieval.PACK_VECTORS_SQL),
    "scan_vectors": (retrieval.scan_vectors, retrieval.SCAN_VECTORS_SQL),
    "vector_profile": (retrieval.vector_profile, retrieval.VECTOR_PROFILE_SQL),
    "knn_comments": (retrieval.knn_comments, retrieval.KNN_COMMENTS_SQL),
    "retrieve_distinct_comments": (retrieval.retrieve_distinct_comments, retrieval.RETRIEVE_DISTINCT_COMMENTS_SQL),
    "nearest_vectors_l2": (retrieval.nearest_vectors_l2, retrieval.NEAREST_VECTORS_L2_SQL),
    "assemble_context": (answering.assemble_context, answering.ASSEMBLE_CONTEXT_SQL),
    "cited_hits": (answering.cited_hits, answering.CITED_HITS_SQL),
    "chat_history": (answering.chat_history, answering.CHAT_HISTORY_SQL),
    "chat_transcripts": (answering.chat_transcripts, answering.CHAT_TRANSCRIPTS_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    register_views(con, sf001, TABLES)
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    cols, want = duckdb_rows(duck, sql)
    got = spark_rows(df)
    assert df.columns == cols
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["curate_comments", "current_videos", "quality_report", "video_comments",
                                  "knn_comments", "comments_of_top_videos", "quarantine_rejects",
                                  "channel_weekly_mart", "video_growth"])
def test_odd_tables(spark, odd, name):
    """The copy with nulls, repeated rows and repeated keys gives the same rows as the SQL."""
    job, sql = CASES[name]
    con = duckdb.connect()
    register_views(con, odd, TABLES)
    cols, want = duckdb_rows(con, sql)
    got = spark_rows(job(spark, odd))
    assert got == want, diff(got, want)
