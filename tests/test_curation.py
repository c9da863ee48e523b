"""Curation, de-duplication and quality rules on hand-made rows."""

from vidlake.operators.curate import curate, current_view
from vidlake.schemas import CHANNEL, VIDEO

VIDEO_DDL = ("video_id string, title string, published_at string, view_count long, like_count long, "
             "comment_count long, duration string, tags string, channel_id string, run_id string, "
             "landed_at timestamp")


def videos(spark, rows):
    full = [r + (None,) * (10 - len(r)) + (None,) for r in rows]
    return spark.createDataFrame(full, VIDEO_DDL)


def test_latest_record_wins_and_bad_rows_drop(spark):
    raw = videos(spark, [
        ("v1", "a", "2025-01-01T00:00:00Z", 1, 1, 1, "PT1M", "", "c", "r1"),
        ("v1", "a", "2025-01-02T00:00:00Z", 2, 2, 2, "PT1M", "", "c", "r1"),
        ("v2", "b", "2025-01-01T00:00:00Z", 5, 0, 0, None, "", "c", "r1"),
        ("v2", "b", "junk", 9, 0, 0, None, "", "c", "r1"),
        ("v3", "c", "junk", 1, 0, 0, None, "", "c", "r1"),
        (None, "d", "2025-01-01T00:00:00Z", 1, 0, 0, None, "", "c", "r1"),
        (None, None, None, None, None, None, None, None, None, "r1"),
    ])
    rows = {r["video_id"]: r for r in curate(raw, VIDEO).collect()}
    assert set(rows) == {"v1", "v2"}
    assert rows["v1"]["view_count"] == 2 and rows["v1"]["total_seconds"] == 60
    assert rows["v2"]["view_count"] == 5 and rows["v2"]["total_seconds"] == 0


def test_ties_break_the_same_way_under_any_partitioning(spark):
    rows = [("v1", t, "2025-01-01T00:00:00Z", n, 0, 0, "PT1S", "", "c", "r1")
            for t in ("a", "b", None) for n in (1, 3, None)]
    raw = videos(spark, rows)
    winners = set()
    for parts in (1, 3, 7):
        winners.add(tuple(curate(raw.repartition(parts), VIDEO).first()))
    assert len(winners) == 1
    (winner,) = winners
    assert winner[2] == "b" and winner[4] == 3


def test_current_view_uses_run_as_last_tiebreak(spark):
    raw = videos(spark, [("v1", "a", "2025-01-01T00:00:00Z", 1, 1, 1, "PT1M", "", "c", "r1"),
                         ("v1", "a", "2025-01-01T00:00:00Z", 1, 1, 1, "PT1M", "", "c", "r2")])
    assert [r["run_id"] for r in current_view(curate(raw, VIDEO), VIDEO).collect()] == ["r2"]


def test_curated_plan_reduces_before_the_shuffle(spark, sf001):
    from vidlake.operators.curate import curate
    from vidlake.plans.curation import raw
    from vidlake.schemas import COMMENT
    df = curate(raw(spark, sf001, COMMENT), COMMENT)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_curated_table_report_and_registration(spark, sf001, scratch):
    from vidlake.plans.curation import raw, store_curated
    from vidlake.schemas import CHANNEL
    written = store_curated(spark, raw(spark, sf001, CHANNEL), CHANNEL, scratch)
    assert written.inputFiles()[0].removeprefix("file://").startswith(scratch)
    assert spark.table("curated_channels").count() == written.count() > 0
    report = spark.read.parquet(f"{scratch}/quality")
    assert report.select("entity").distinct().collect() == [("channel",)]
