import json

import pytest
from pyspark.sql import functions as F

from tenantlens.plans.loads.activities import ACTIVITIES, ActivityLoad
from tenantlens.plans.loads.daily_summary import update_daily_summary
from tenantlens.plans.loads.inventory import WORKSPACES, WorkspaceLoad
from tenantlens.plans.loads.job import EXTRACT_LOADS, get_load_status, run_loads
from tenantlens.plans.loads.paged import (
    GIT_CONNECTIONS,
    TENANT_SETTINGS,
    GitConnectionLoad,
    TenantSettingLoad,
)
from tenantlens.plans.loads.scans import (
    ARTIFACTS,
    DATASOURCES,
    LINEAGE,
    MEMBERS,
    ScanLoad,
)
from tenantlens.plans.loads.summaries import DAILY_ACTIVITY
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.activities import normalize_activities
from tenantlens.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    activity,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_without_load_metadata,
    extract_page,
    read_rows,
    record,
    make_source_df,
    collect_sorted_tuples,
)


def test_incremental_loads_match_full_load(spark, lake, source, awkward_dir):
    def is_early(row):
        return row.get("published_at", row.get("extracted_at", at())) < at(10)

    early_tables = {
        name: list(filter(is_early, read_rows(awkward_dir, name)))
        for name in TABLE_SCHEMAS
    }
    run_loads(lake, source(**early_tables), initial=True)
    run_loads(lake, awkward_dir, extracts=["activities", "git_connections"])
    counts_df = run_loads(lake, awkward_dir)
    assert_matches_sql(counts_df, "load_all_extracts", awkward_dir)

    full_load_lake = Lakehouse.temporary(spark)
    run_loads(full_load_lake, awkward_dir, initial=True)
    for load in EXTRACT_LOADS.values():
        for table in load.tables:
            actual_df = spark.sql(f"SELECT * FROM {lake.database}.{table.name}")
            expected_df = table.read(full_load_lake)
            assert_same_rows(
                collect_without_load_metadata(actual_df),
                collect_without_load_metadata(expected_df),
            )


def test_every_activity_is_stored_raw_and_curated_or_quarantined(lake, source):
    log = [
        activity(1),
        activity(1),
        activity(2, created_at=None),
        activity(3, operation=None),
    ]
    load = ActivityLoad(lake, source(activity_log=[*log, log[-1]]))
    for _ in range(2):
        load.run(initial=True)
        assert collect_sorted_tuples(
            load.read_raw(), *load.source_rows().columns
        ) == collect_sorted_tuples(load.source_rows())
        assert collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id") == [(1,)]
        quarantined = collect_sorted_tuples(
            lake.quarantined("activities"), "activity_id", "reason"
        )
        assert quarantined == [(2, "no created_at"), (3, "no operation")]
    assert collect_sorted_tuples(load.reconcile()) == [
        (None, 1, 0, 1, 0),
        (at().date(), 2, 1, 1, 0),
    ]


def test_initial_load_backfills_rows_before_watermark(spark, lake, source):
    load = ActivityLoad(
        lake, source(activity_log=[activity(1, day=0), activity(2, day=5)])
    )
    load.run(load.source_rows().where(F.col("activity_id") == 2))
    load.run()
    assert collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id") == [(2,)]
    load.run(initial=True)
    assert collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id") == [(1,), (2,)]


@pytest.mark.parametrize("step", ["write_raw", "curate"])
def test_failure_before_checkpoint_creates_no_duplicates(
    lake, source, monkeypatch, step
):
    late_activity = activity(2, day=0, published_at=at(6))
    load = ActivityLoad(
        lake, source(activity_log=[activity(1), late_activity, activity(3, day=9)])
    )
    load.run(load.source_rows().where(F.col("published_at") < at(1)))

    def run_step_then_fail(*args):
        getattr(ActivityLoad, step)(load, *args)
        raise InterruptedError

    second_batch_df = load.source_rows().where(F.col("published_at") < at(7))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, step, run_step_then_fail)
        load.run(second_batch_df)
    load.run(second_batch_df)
    load.run()

    expected = [(1, 1), (2, 2), (3, 3)]
    assert (
        collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id", "load_run")
        == expected
    )
    assert collect_sorted_tuples(load.read_raw(), "activity_id", "load_run") == expected


def test_empty_run_does_not_commit_raw_rows_of_interrupted_run(lake, source):
    load = ActivityLoad(lake, source(activity_log=[activity(1)]))
    load.write_raw(load.source_rows(), load_run=1)
    load.run(load.source_rows().limit(0))
    load.run()
    assert collect_sorted_tuples(load.read_raw(), "activity_id", "load_run") == [(1, 1)]


def test_status_reports_pending_and_quarantined_rows(lake, source):
    log = [activity(1), activity(2, operation=None), activity(3, day=4)]
    source_dir = source(
        activity_log=log, capacity_extracts=[record(1, capacity_id="c")]
    )
    load = ActivityLoad(lake, source_dir)
    load.run(load.source_rows().where(F.col("published_at") < at(1)))
    nonzero_rows = [
        row
        for row in collect_sorted_tuples(get_load_status(lake, source_dir))
        if any(row[1:])
    ]
    assert nonzero_rows == [("activities", 1, 1, 1, 1), ("capacities", 0, 0, 1, 0)]


def test_rebuild_is_idempotent_and_later_runs_add_no_duplicates(lake, source):
    late_activities = [activity(10 + day, day, published_at=at(9)) for day in range(3)]
    load = ActivityLoad(
        lake, source(activity_log=[activity(1, day=1), *late_activities])
    )
    load.run(load.source_rows().where(F.col("published_at") < at(5)))
    load.land(load.source_rows())
    for _ in range(2):
        load.rebuild(at(1).date(), at(1).date())
        assert collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id") == [
            (1,),
            (11,),
        ]
    assert [missing for *_, missing in collect_sorted_tuples(load.reconcile())] == [
        1,
        0,
        1,
    ]
    load.run()
    assert collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id") == [
        (1,),
        (10,),
        (11,),
        (12,),
    ]


def test_daily_summary_counts_distinct_users_across_increments(spark, lake):
    def apply_increment(increment, *log):
        activities_df = normalize_activities(make_source_df(spark, "activity_log", log))
        update_daily_summary(lake, activities_df, increment)

    first_batch = [activity(1), activity(2, workspace_id="quiet")]
    second_batch = [
        activity(3, user_id=" ANN@a.example"),
        activity(4, user_id="bob@a.example"),
    ]
    for increment, log in [
        (1, first_batch),
        (2, second_batch),
        (2, second_batch),
        (1, first_batch),
    ]:
        apply_increment(increment, *log)
    summary_df = DAILY_ACTIVITY.read(lake).drop("activity_date", "week")
    assert collect_sorted_tuples(summary_df) == [("quiet", 1, 1, 1), ("w", 3, 2, 2)]


def test_late_workspace_row_does_not_overwrite_newer_row(lake, source):
    rows = [
        record(1, day=1, workspace_id="gone"),
        record(2, day=5, workspace_id="kept", display_name=None),
        record(3, day=0, workspace_id="kept", display_name="Old name"),
    ]
    for count in range(1, 4):
        WorkspaceLoad(lake, source(workspace_extracts=rows[:count])).run()
    columns = ["workspace_id", "display_name", "first_seen_at", "is_listed"]
    assert collect_sorted_tuples(WORKSPACES.read(lake), *columns) == [
        ("gone", None, at(1), False),
        ("kept", None, at(0), True),
    ]


def test_newer_scan_replaces_workspace_rows_in_all_four_tables(lake, source):
    artifact = {
        "artifact_id": "a",
        "upstream_ids": ["b"],
        "datasources": [{"server": "s"}],
    }
    scan_fields = {"artifacts": [artifact], "members": [{"user_id": "ann@a.example"}]}
    scans = [
        record(1, day=1, workspace_id="other", **scan_fields),
        record(2, day=1, workspace_id="emptied", **scan_fields),
        record(3, day=3, workspace_id="emptied"),
        record(4, day=2, workspace_id="emptied", **scan_fields),
    ]
    for count, expected in [
        (2, [("emptied",), ("other",)]),
        (3, [("other",)]),
        (4, [("other",)]),
    ]:
        ScanLoad(lake, source(workspace_scans=scans[:count])).run()
        for table in (ARTIFACTS, MEMBERS, DATASOURCES, LINEAGE):
            assert collect_sorted_tuples(table.read(lake), "workspace_id") == expected


def test_late_pages_complete_or_invalidate_loaded_extraction(lake, source):
    def make_page(page_id, day, *workspaces, tenant_id=1):
        return {
            "page_id": page_id,
            "tenant_id": tenant_id,
            "extracted_at": at(day),
            "extract_name": "git_connections",
            "body": json.dumps(
                {"value": [{"workspaceId": name} for name in workspaces]}
            ),
        }

    pages = [make_page(0, 0, "other", tenant_id=2), make_page(1, 0, "old")]
    for new_page, expected in [
        (make_page(2, 7, "new"), ["new", "other"]),
        (make_page(3, 7, "late"), ["late", "new", "other"]),
        (make_page(4, 7) | {"body": None}, ["old", "other"]),
        (make_page(5, 7, "later still"), ["old", "other"]),
        (make_page(6, 14), ["other"]),
    ]:
        pages.append(new_page)
        GitConnectionLoad(lake, source(extract_pages=pages)).run()
        assert [
            name
            for (name,) in collect_sorted_tuples(
                GIT_CONNECTIONS.read(lake), "workspace_id"
            )
        ] == expected
    assert collect_sorted_tuples(lake.quarantined("git_connections"), "page_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_reload_drops_removed_settings_and_preserves_other_days(lake, source):
    def make_page(day, **settings):
        entries = [
            {"settingName": name, "enabled": enabled}
            for name, enabled in settings.items()
        ]
        return extract_page(day, day, "tenant_settings", *entries)

    pages = [make_page(day, A=True, B=True) for day in range(3)]
    TenantSettingLoad(lake, source(extract_pages=pages)).run()
    corrected_load = TenantSettingLoad(
        lake, source(extract_pages=[make_page(1, A=False)])
    )
    corrected_load.reload([at(1).date(), at(2).date()])
    corrected_load.run()
    assert collect_sorted_tuples(
        TENANT_SETTINGS.read(lake), "snapshot_date", "setting_name", "enabled"
    ) == [
        (at(0).date(), "A", True),
        (at(0).date(), "B", True),
        (at(1).date(), "A", False),
    ]
    history = collect_sorted_tuples(
        TenantSettingLoad.typed_rows(lake), "page_id", "body"
    )
    assert history == [(0, pages[0]["body"]), (1, make_page(1, A=False)["body"])]
