"""Streaming equals batch curation; writes are idempotent per run; landed JSON reads with a fixed schema."""

import json
import os

import pytest
from pyspark.sql import functions as F

from vidlake.operators.curate import curate
from vidlake.plans.ingestion import weekly_run
from vidlake.schemas import COMMENT, VIDEO
from vidlake.sources.landed import read_raw, write_curated
from vidlake.sources.tables import read_table
from vidlake.streaming.curate_stream import read_curated, run_until_caught_up
from vidlake.testing import spark_rows


def _land(df, path, files):
    df.repartition(files).write.mode("overwrite").json(path)


def test_stream_equals_batch_across_restarts(spark, odd, scratch):
    raw = read_table(spark, odd, "raw_comments")
    want = spark_rows(curate(raw, COMMENT))
    late = F.col("landed_at") > F.lit("2025-04-01").cast("timestamp")
    _land(raw.filter(~late | F.col("landed_at").isNull()), f"{scratch}/landing/a", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_until_caught_up(spark, f"{scratch}/landing/*", COMMENT, out, ckpt, max_files_per_trigger=1)
    _land(raw.filter(late), f"{scratch}/landing/b", 3)
    run_until_caught_up(spark, f"{scratch}/landing/*", COMMENT, out, ckpt, max_files_per_trigger=2)
    assert spark_rows(read_curated(spark, out, COMMENT)) == want
    run_until_caught_up(spark, f"{scratch}/landing/*", COMMENT, out, ckpt)
    assert spark_rows(read_curated(spark, out, COMMENT)) == want


def test_rewriting_a_run_changes_nothing_else(spark, odd, scratch):
    curated = curate(read_table(spark, odd, "raw_videos"), VIDEO)
    path = write_curated(curated, scratch, VIDEO)
    before = spark_rows(spark.read.parquet(path))
    one_run = curated.select("run_id").first()["run_id"]
    write_curated(curated.filter(F.col("run_id") == one_run), scratch, VIDEO)
    assert spark_rows(spark.read.parquet(path)) == before


def test_weekly_run_is_repeatable(spark, odd, scratch):
    pages = tuple(read_table(spark, odd, t) for t in ("channel_pages", "playlist_pages", "video_pages",
                                                       "comment_pages"))
    first = spark_rows(weekly_run(spark, pages, f"{scratch}/lake"))
    second = spark_rows(weekly_run(spark, pages, f"{scratch}/lake"))
    assert first == second
    runs = {r[0] for r in first}
    assert runs == {r["run_id"] for r in pages[0].select("run_id").distinct().collect()}
    assert spark.table("curated_videos").count() == spark.read.parquet(f"{scratch}/lake/curated/video").count()


def test_array_wrapped_sample_reads_in_line_mode(spark, scratch):
    # Three made-up video records in an array, one per line, as a sample file might hold them.
    recs = [{"video_id": f"v{i}", "title": "t", "published_at": "2025-01-01T00:00:00Z"} for i in range(3)]
    lines = ["["] + [json.dumps(r) + ("," if i < 2 else "") for i, r in enumerate(recs)] + ["]"]
    os.makedirs(f"{scratch}/raw", exist_ok=True)
    with open(f"{scratch}/raw/videos.json", "w") as fh:
        fh.write("\n".join(lines))
    df = read_raw(spark, f"{scratch}/raw", VIDEO, with_run=False)
    assert df.count() == 5
    typed = df.withColumn("run_id", F.lit("r"))
    assert curate(typed, VIDEO).count() == 3


def test_registering_leaves_managed_tables_alone(spark, scratch):
    import warnings
    from vidlake.sources.landed import register_tables
    spark.range(3).write.mode("overwrite").saveAsTable("vidlake_managed_probe")
    path = f"{scratch}/t"
    spark.range(5).withColumn("run_id", F.lit("r")).write.partitionBy("run_id").parquet(path)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        register_tables(spark, {"vidlake_managed_probe": path, "vidlake_external_probe": path})
    assert spark.table("vidlake_managed_probe").count() == 3
    assert spark.table("vidlake_external_probe").count() == 5
    assert any("not made here" in str(w.message) for w in caught)
    spark.sql("DROP TABLE vidlake_managed_probe")


def _landed(spark, run, names):
    """Raw rows of one run, made up for the test."""
    channels = spark.createDataFrame([(run, n, n, "2025-01-01T00:00:00Z", 1, 1, 1) for n in names],
                                     "run_id string, channel_id string, channel_name string, published_at string, "
                                     "subscriber_count long, total_views long, video_count long")
    videos = spark.createDataFrame([(run, n, n, "2025-01-01T00:00:00Z", 1, 1, 1, "PT1S", "", "c") for n in names],
                                   "run_id string, video_id string, title string, published_at string, "
                                   "view_count long, like_count long, comment_count long, duration string, "
                                   "tags string, channel_id string")
    comments = spark.createDataFrame([(run, "v", n, "a", "2025-01-01T00:00:00Z", "hi", 1) for n in names],
                                     "run_id string, video_id string, comment_id string, author_display_name string, "
                                     "published_at string, text_display string, like_count long")
    return {"channel": channels, "video": videos, "comment": comments}


def test_a_run_leaves_others_alone(spark, scratch):
    from vidlake.plans.ingestion import curate_runs
    from vidlake.sources import landed
    base = f"{scratch}/lake"
    files = lambda run: {f: os.path.getmtime(f"{base}/curated/video/run_id={run}/{f}")
                         for f in os.listdir(f"{base}/curated/video/run_id={run}")}
    runs = lambda *r: spark.createDataFrame([(x,) for x in r], "run_id string")
    landed.write_raw(_landed(spark, "007", ["a", "b"]), base, ["007"])
    curate_runs(spark, base, runs=runs("007"))
    before = files("007")
    landed.write_raw(_landed(spark, "7", ["c"]), base, ["7"])
    report = curate_runs(spark, base, runs=runs("7"))
    assert files("007") == before
    assert {r["run_id"] for r in report.select("run_id").distinct().collect()} == {"7"}
    count = lambda: {r["run_id"]: r["count"] for r in landed.read_curated(
        spark, f"{base}/curated/video", VIDEO).groupBy("run_id").count().collect()}
    assert count() == {"007": 2, "7": 1}
    assert {r["run_id"] for r in spark.table("curated_videos").collect()} == {"007", "7"}
    landed.write_raw(_landed(spark, "7", []), base, ["7"])
    curate_runs(spark, base, runs=runs("7"))
    assert count() == {"007": 2}


def test_an_emptied_run_loses_its_old_rows(spark, scratch):
    from vidlake.plans.curation import store_curated
    both = _landed(spark, "r", ["a"])["video"].union(_landed(spark, "s", ["b"])["video"])
    assert store_curated(spark, both, VIDEO, scratch).count() == 2
    emptied = _landed(spark, "r", ["a"])["video"].withColumn("video_id", F.lit(None).cast("string"))
    assert store_curated(spark, emptied, VIDEO, scratch).isEmpty()
    assert [r["run_id"] for r in spark.table("curated_videos").collect()] == ["s"]
