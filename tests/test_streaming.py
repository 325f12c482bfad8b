"""The streamed change feed, once drained, gives the same table as the batch merge."""

from __future__ import annotations

from compare import normalise_rows
from hubsight.plans import jobs
from hubsight.session import new_work_path
from hubsight.sources import read_table, table_path
from hubsight.sources.versions import current_version


def test_streamed_updates_equal_batch_merge(spark, small_dir):
    streamed = jobs.stream_activity_updates_apply(spark, small_dir)
    batch = jobs.merge_activity_updates(spark, small_dir)
    assert streamed.columns == batch.columns
    assert normalise_rows(streamed.collect()) == normalise_rows(batch.collect())


def test_streams_resume_and_merge_keeps_rejects(spark, small_dir):
    """Half the feed, a stop, then the rest with some changes delivered again: the same as the whole feed at once."""
    data_dir, out = new_work_path(spark, "feed"), new_work_path(spark, "streams")
    raw, feed = (read_table(spark, small_dir, t) for t in ("activity_raw", "activity_updates"))
    unknown = feed.orderBy("change_id").limit(1).selectExpr(
        *["-1L as " + c if c in ("change_id", "activity_id") else c for c in feed.columns])
    raw.write.parquet(table_path(data_dir, "activity_raw"))
    for part in (feed.filter("change_id % 2 = 0").union(unknown), feed.filter("change_id % 2 = 1 or change_id % 10 = 0")):
        part.coalesce(1).write.mode("append").parquet(table_path(data_dir, "activity_updates"))
        applied = jobs.stream_activity_updates_apply(spark, data_dir, f"{out}/apply")
        daily = jobs.stream_hub_daily_changes(spark, data_dir, f"{out}/daily")
    merged = jobs.merge_activity_updates(spark, data_dir, f"{out}/merged")
    assert normalise_rows(applied.collect()) == normalise_rows(merged.collect())
    assert normalise_rows(daily.collect()) == normalise_rows(jobs.stream_hub_daily_changes(spark, data_dir).collect())
    for place in (f"{current_version(spark, f'{out}/merged')}/rejects", current_version(spark, f"{out}/apply/rejects")):
        rejects = spark.read.parquet(place)
        assert rejects.filter("change_id = -1 and reason is not null").count() == 1
        assert rejects.join(raw, "activity_id").count() == 0


def test_refresh_without_new_changes_gives_the_same_table(spark, small_dir):
    out = new_work_path(spark, "refreshed")
    written = jobs.refresh_hub_year_features(spark, small_dir, out)
    assert normalise_rows(written.collect()) == normalise_rows(jobs.refresh_hub_year_features(spark, small_dir).collect())
    first = current_version(spark, out)
    assert normalise_rows(jobs.refresh_hub_year_features(spark, small_dir, out).collect()) == normalise_rows(written.collect())
    assert current_version(spark, out) == first and spark.read.parquet(first).count() == written.count() > 0


def test_merging_again_changes_nothing(spark, small_dir):
    out = new_work_path(spark, "merged_twice")
    once = normalise_rows(jobs.merge_activity_updates(spark, small_dir, out).collect())
    first = current_version(spark, out)
    assert normalise_rows(jobs.merge_activity_updates(spark, small_dir, out).collect()) == once
    assert current_version(spark, out) == first
