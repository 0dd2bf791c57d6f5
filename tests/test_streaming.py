import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tenantlens.streaming.activities import (
    ActivityFeed,
    CapacityLoadFeed,
    OperationTrendFeed,
)
from tenantlens.streaming.copies import BatchSpan, append_new_to_ledger
from tenantlens.streaming.operations import DECIDING_POLLS, OperationFeed
from tenantlens.streaming.scans import InventoryFeed
from tests.support import (
    activity,
    assert_matches_sql,
    at,
    call,
    read_rows,
    make_source_df,
    collect_sorted_tuples,
)

FEEDS = {
    "stream_activity_load": ActivityFeed,
    "stream_activity_trend": OperationTrendFeed,
    "stream_activity_by_capacity": CapacityLoadFeed,
    "stream_operation_status": OperationFeed,
    "stream_scan_inventory": InventoryFeed,
}


@pytest.mark.parametrize("query", FEEDS)
def test_out_of_order_delivery_and_crash_do_not_change_result(
    spark, lake, awkward_dir, monkeypatch, query
):
    feed = FEEDS[query](lake, awkward_dir)
    rows = read_rows(awkward_dir, feed.source_table)
    random.Random(4).shuffle(rows)

    def apply_and_crash(batch_df, batch_id):
        FEEDS[query].apply(feed, batch_df, batch_id)
        raise InterruptedError("crashed before the checkpoint")

    feed.deliver(make_source_df(spark, feed.source_table, rows[::2]))
    assert not feed.result().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before"
    ):
        patch.setattr(feed, "apply", apply_and_crash)
        feed.deliver(make_source_df(spark, feed.source_table, rows[1::2]))

    restarted_feed = FEEDS[query](lake, awkward_dir)
    restarted_feed.deliver(make_source_df(spark, feed.source_table, rows[:20]))
    assert_matches_sql(restarted_feed.result(), query, awkward_dir)


def test_json_stream_ingests_new_files_and_quarantines_duplicate_invalid_row_once(
    spark, lake, source
):
    feed = ActivityFeed(lake, source())
    activities = [
        activity(1, created_at=at(microseconds=5)),
        activity(2, operation=None),
    ]
    for delivery in ("first", "again"):
        lake.write_json(
            f"inbox/{delivery}", make_source_df(spark, "activity_log", activities)
        )
        feed.start(lake.path("inbox"), "json").awaitTermination()
    feed.start(lake.path("inbox"), "json").awaitTermination()

    assert collect_sorted_tuples(feed.result(), "activity_id", "created_at") == [
        (1, at(microseconds=5))
    ]
    assert collect_sorted_tuples(
        lake.quarantined(feed.name), "activity_id", "reason"
    ) == [(2, "no operation")]


def test_ledger_deduplicates_without_reading_files_before_batch_time_range(spark, lake):
    def append_batch(batch_id, *activities):
        batch_df = make_source_df(spark, "activity_log", list(activities))
        return append_new_to_ledger(
            lake, "ledger", batch_df, BatchSpan.of(batch_df, batch_id)
        )

    for file in append_batch(0, activity(1, day=0)).inputFiles():
        Path(urlparse(file).path).write_text(
            "damaged on purpose, so that reading it would fail"
        )
    append_batch(1, activity(2, day=1), activity(3, day=5))
    assert collect_sorted_tuples(
        append_batch(2, activity(2, day=1), activity(4, day=2)), "activity_id"
    ) == [(4,)]


def test_polls_for_new_deployments_do_not_rewrite_existing_files(spark, lake, source):
    def make_polls_df(*deploy_ids):
        calls = [call(n, "poll", deploy_id=n, operation_id=n) for n in deploy_ids]
        return make_source_df(spark, "service_calls", calls)

    feed = OperationFeed(lake, source())
    feed.apply(make_polls_df(*range(0, 40_000, 1000)), 0)
    folders_before = set(DECIDING_POLLS.current_folders(lake))
    feed.apply(make_polls_df(*range(50_000, 50_100)), 1)
    assert folders_before < set(DECIDING_POLLS.current_folders(lake))
    assert feed.result().count() == 140
