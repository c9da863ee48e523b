"""Curation jobs over the landed entity tables.

curate_*   each run's landed records, typed, filtered and one per key, written,
           checked and registered for SQL
current_*  one latest record per key across all runs
quality reports and verdicts over curated and over landed rows
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.time import duration_seconds, strict_duration_seconds, to_instant
from vidlake.operators.curate import curate, current_from_raw, type_entity
from vidlake.operators.quality import QualityGateError, evaluate_entity, verdict
from vidlake.schemas import CHANNEL, COMMENT, ENTITIES, VIDEO, Entity
from vidlake.session import work_dir
from vidlake.sources.landed import read_curated, register_tables, write_curated, write_quality_report, write_runs
from vidlake.sources.tables import read_table


def raw(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, tables_dir, entity.table)


def store_curated(spark: SparkSession, landed: DataFrame, entity: Entity, base: str, gate: bool = False) -> DataFrame:
    """Curate landed rows, write them by run under ``base`` and return what these runs now hold.

    A run that has no rows left after curation loses the rows of earlier times.

    The quality report of its runs is stored beside it and the table registered
    for SQL as ``curated_<entity>s``.  With ``gate`` nothing is written if a rule fails.
    """
    rows, runs = curate(landed, entity), landed.select("run_id").distinct()
    if gate and not evaluate_entity(rows, entity, runs).filter(~F.col("passed")).isEmpty():
        raise QualityGateError(f"rules fail for {entity.name} rows; nothing written under {base}")
    ids = [r["run_id"] for r in runs.collect() if r["run_id"] is not None]
    path = write_curated(rows, base, entity, ids)
    written = read_curated(spark, path, entity).filter(F.col("run_id").isin(ids))
    write_quality_report(evaluate_entity(written, entity, runs), base)
    register_tables(spark, {f"curated_{entity.name}s": path})
    return written


def curate_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's video records: typed timestamp, seconds of duration, one per video."""
    return store_curated(spark, raw(spark, tables_dir, VIDEO), VIDEO, work_dir(spark, "curated"))


def curate_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's channel records: typed timestamp, one per channel."""
    return store_curated(spark, raw(spark, tables_dir, CHANNEL), CHANNEL, work_dir(spark, "curated"))


def curate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's comment records: typed timestamp, one per comment; text untouched."""
    return store_curated(spark, raw(spark, tables_dir, COMMENT), COMMENT, work_dir(spark, "curated"))


def current_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest record per video across all runs."""
    return current_from_raw(raw(spark, tables_dir, VIDEO), VIDEO)


def current_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest record per comment across all runs."""
    return current_from_raw(raw(spark, tables_dir, COMMENT), COMMENT)


def current_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest record per channel across all runs."""
    return current_from_raw(raw(spark, tables_dir, CHANNEL), CHANNEL)


def rejects(landed: DataFrame, entity: Entity) -> DataFrame:
    """The landed rows that curation drops for a missing or unreadable required value, with the ``reason``."""
    reason = F.when(F.col(entity.key).isNull(), "missing_key")
    if "published_at" in entity.required:
        reason = reason.when(F.col("published_at").isNull(), "missing_timestamp").when(
            to_instant("published_at").isNull(), "bad_timestamp")
    return landed.withColumn("reason", reason).filter("reason is not null")


def store_rejects(spark: SparkSession, landed: DataFrame, entity: Entity, base: str) -> DataFrame:
    """Write rejected rows with all their columns by run under ``base`` and return the written table.

    Storing runs again replaces exactly their rows, also where none are rejected any more.
    """
    rows = rejects(landed, entity)
    runs = [r["run_id"] for r in landed.select("run_id").distinct().collect()]
    path = write_runs(rows, f"{base}/quarantine/{entity.name}", runs)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record that curation drops, set aside by entity and run, with the reason."""
    base, parts = work_dir(spark, "rejects"), []
    for entity in ENTITIES.values():
        rows = store_rejects(spark, raw(spark, tables_dir, entity), entity, base)
        parts.append(rows.select("run_id", F.lit(entity.name).alias("entity"), F.col(entity.key).alias("record_id"),
                                 "published_at", "reason", "landed_at"))
    return reduce(DataFrame.unionByName, parts)


def video_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed duration text read by the lenient and the strict rule."""
    durations = raw(spark, tables_dir, VIDEO).select("duration").distinct()
    return durations.select(
        "duration",
        duration_seconds("duration").alias("total_seconds"),
        strict_duration_seconds("duration").alias("strict_seconds"))


def _report(spark: SparkSession, tables_dir: str, curated: bool) -> DataFrame:
    parts = []
    for entity in ENTITIES.values():
        landed = raw(spark, tables_dir, entity)
        rows = curate(landed, entity) if curated else type_entity(landed, entity)
        runs = landed.select("run_id").distinct()
        parts.append(evaluate_entity(rows, entity, runs))
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rules on each run's curated tables, one row per run, entity and rule; stored, then read back."""
    report = _report(spark, tables_dir, curated=True)
    path = write_quality_report(report, work_dir(spark, "quality"))
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rules on each run's landed rows, only typed: nothing dropped or merged."""
    return _report(spark, tables_dir, curated=False)


def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and entity, whether the whole suite passed and how many rules failed."""
    return verdict(_report(spark, tables_dir, curated=True))


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts against null and distinct key counts of each landed entity table."""
    parts = []
    for entity in ENTITIES.values():
        df = raw(spark, tables_dir, entity)
        parts.append(df.agg(
            F.lit(entity.table).alias("table_name"), F.lit(entity.key).alias("key_column"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(entity.key).isNull()).alias("n_null_keys"),
            F.count_distinct(entity.key).alias("n_distinct_keys")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named
# after the landed tables.  Tests compare the jobs with these.

_INSTANT_SQL = ("CASE WHEN regexp_full_match({c}, "
                r"'\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})') "
                "THEN TRY_CAST({c} AS TIMESTAMPTZ) END")
_SECONDS_SQL = ("coalesce(TRY_CAST(regexp_extract(duration, '(\\d+)H', 1) AS BIGINT), 0) * 3600 + "
                "coalesce(TRY_CAST(regexp_extract(duration, '(\\d+)M', 1) AS BIGINT), 0) * 60 + "
                "coalesce(TRY_CAST(regexp_extract(duration, '(\\d+)S', 1) AS BIGINT), 0)")

TYPED_VIDEOS_SQL = f"""
SELECT run_id, video_id, title, {_INSTANT_SQL.format(c='published_at')} AS published_at,
       view_count, like_count, comment_count, duration, tags, channel_id,
       {_SECONDS_SQL} AS total_seconds
FROM raw_videos"""
TYPED_CHANNELS_SQL = f"""
SELECT run_id, channel_id, channel_name, {_INSTANT_SQL.format(c='published_at')} AS published_at,
       subscriber_count, total_views, video_count
FROM raw_channels"""
TYPED_COMMENTS_SQL = f"""
SELECT run_id, video_id, comment_id, author_display_name,
       {_INSTANT_SQL.format(c='published_at')} AS published_at, text_display, like_count
FROM raw_comments"""

_VIDEO_ORDER = ("published_at DESC NULLS LAST, title DESC NULLS LAST, view_count DESC NULLS LAST, "
                "like_count DESC NULLS LAST, comment_count DESC NULLS LAST, duration DESC NULLS LAST, "
                "tags DESC NULLS LAST, channel_id DESC NULLS LAST")
_CHANNEL_ORDER = ("published_at DESC NULLS LAST, channel_name DESC NULLS LAST, "
                  "subscriber_count DESC NULLS LAST, total_views DESC NULLS LAST, video_count DESC NULLS LAST")
_COMMENT_ORDER = ("published_at DESC NULLS LAST, video_id DESC NULLS LAST, "
                  "author_display_name DESC NULLS LAST, text_display DESC NULLS LAST, like_count DESC NULLS LAST")


def _latest_sql(source: str, keys: str, order: str, where: str) -> str:
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY {order}) AS _rn FROM ({source}) WHERE {where}) WHERE _rn = 1")


CURATED_VIDEOS_SQL = _latest_sql(TYPED_VIDEOS_SQL, "run_id, video_id", _VIDEO_ORDER,
                                 "video_id IS NOT NULL AND published_at IS NOT NULL")
CURATED_CHANNELS_SQL = _latest_sql(TYPED_CHANNELS_SQL, "run_id, channel_id", _CHANNEL_ORDER,
                                   "channel_id IS NOT NULL")
CURATED_COMMENTS_SQL = _latest_sql(TYPED_COMMENTS_SQL, "run_id, comment_id", _COMMENT_ORDER,
                                   "comment_id IS NOT NULL AND published_at IS NOT NULL")
CURRENT_VIDEOS_SQL = _latest_sql(CURATED_VIDEOS_SQL, "video_id", _VIDEO_ORDER + ", run_id DESC", "true")
CURRENT_CHANNELS_SQL = _latest_sql(CURATED_CHANNELS_SQL, "channel_id", _CHANNEL_ORDER + ", run_id DESC",
                                   "true")
CURRENT_COMMENTS_SQL = _latest_sql(CURATED_COMMENTS_SQL, "comment_id", _COMMENT_ORDER + ", run_id DESC",
                                   "true")

QUARANTINE_REJECTS_SQL = " UNION ALL ".join(f"""
SELECT run_id, '{entity}' AS entity, {entity}_id AS record_id, published_at,
       CASE WHEN {entity}_id IS NULL THEN 'missing_key' WHEN published_at IS NULL THEN 'missing_timestamp'
            ELSE 'bad_timestamp' END AS reason, landed_at
FROM raw_{entity}s WHERE {entity}_id IS NULL{extra}"""
    for entity, extra in (("channel", ""), *((e, f" OR {_INSTANT_SQL.format(c='published_at')} IS NULL")
                                             for e in ("video", "comment"))))

_N = r"(\d+(?:\.\d+)?)"
_STRICT = rf"^P(?:{_N}W)?(?:{_N}D)?(?:T(?:{_N}H)?(?:{_N}M)?(?:{_N}S)?)?$"
_STRICT_SUM = " + ".join(
    f"coalesce(TRY_CAST(nullif(regexp_extract(duration, '{_STRICT}', {g}), '') AS DECIMAL(30,9)), 0) * {w}"
    for g, w in enumerate((604800, 86400, 3600, 60, 1), start=1))
VIDEO_DURATIONS_SQL = f"""
SELECT duration, {_SECONDS_SQL} AS total_seconds,
       CASE WHEN regexp_full_match(duration, '{_STRICT}') AND duration <> 'P' AND NOT ends_with(duration, 'T')
            THEN CAST(floor({_STRICT_SUM}) AS BIGINT) END AS strict_seconds
FROM (SELECT DISTINCT duration FROM raw_videos)"""


def _rules_sql(source: str, runs: str, entity: str, key: str, completes: list[str]) -> str:
    parts = [
        f"SELECT r.run_id, '{entity}' AS entity, 'is_complete' AS rule, '{key}' AS \"column\", "
        f"CAST(count(s.{key}) AS DOUBLE) / nullif(count(s.run_id), 0) AS metric, 1.0 AS threshold",
        f"SELECT r.run_id, '{entity}', 'is_unique', '{key}', "
        f"CAST(count(DISTINCT s.{key}) AS DOUBLE) / nullif(count(s.{key}), 0), 1.0",
    ]
    parts += [f"SELECT r.run_id, '{entity}', 'completeness', '{c}', "
              f"CAST(count(s.{c}) AS DOUBLE) / nullif(count(s.run_id), 0), 0.9" for c in completes]
    tail = f" FROM (SELECT DISTINCT run_id FROM {runs}) r LEFT JOIN ({source}) s USING (run_id) GROUP BY r.run_id"
    return " UNION ALL ".join(p + tail for p in parts)


def quality_report_sql(videos: str, channels: str, comments: str, runs: str | None = None) -> str:
    body = " UNION ALL ".join([
        _rules_sql(channels, runs or "raw_channels", "channel", "channel_id", ["published_at"]),
        _rules_sql(videos, runs or "raw_videos", "video", "video_id", ["total_seconds", "published_at"]),
        _rules_sql(comments, runs or "raw_comments", "comment", "comment_id", ["published_at"]),
    ])
    return (f"SELECT run_id, entity, rule, \"column\", metric, CAST(threshold AS DOUBLE) AS threshold, "
            f"coalesce(metric >= threshold, false) AS passed FROM ({body})")


QUALITY_REPORT_SQL = quality_report_sql(CURATED_VIDEOS_SQL, CURATED_CHANNELS_SQL, CURATED_COMMENTS_SQL)
RAW_QUALITY_REPORT_SQL = quality_report_sql(TYPED_VIDEOS_SQL, TYPED_CHANNELS_SQL, TYPED_COMMENTS_SQL)
QUALITY_VERDICT_SQL = f"""
SELECT run_id, entity, count(*) AS n_rules, count(*) FILTER (WHERE NOT passed) AS failed_rules,
       count(*) FILTER (WHERE NOT passed) = 0 AS passed
FROM ({QUALITY_REPORT_SQL}) GROUP BY run_id, entity"""
KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {k} IS NULL) AS n_null_keys, count(DISTINCT {k}) AS n_distinct_keys FROM {t}"
    for t, k in (("raw_channels", "channel_id"), ("raw_videos", "video_id"), ("raw_comments", "comment_id")))
