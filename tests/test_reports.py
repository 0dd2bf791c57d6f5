"""Test report boundary conditions with inputs small enough to verify by hand."""

from tenantlens import queries
from tests.support import (
    activity,
    at,
    extract_page,
    record,
    refresh,
    collect_sorted_tuples,
)


def test_weekly_active_count_excludes_user_after_seven_days(spark, source):
    source_dir = source(
        activity_log=[activity(1, day=0), activity(2, day=8, user_id="bob")]
    )
    counts = collect_sorted_tuples(queries.active_users_rolling(spark, source_dir))
    assert [row[2:] for row in counts] == [
        (1, 1, 1, 1),
        *[(0, 1, 1, 0)] * 6,
        (0, 0, 1, 0),
        (1, 1, 2, 1),
    ]


def test_retention_is_computed_per_cohort(spark, source):
    visits = [(0, "ann"), (6, "bob"), (7, "cy"), (14, "ANN"), (15, "ann")]
    log = [activity(n, day, user_id=user) for n, (day, user) in enumerate(visits)]
    assert collect_sorted_tuples(
        queries.user_retention(spark, source(activity_log=log))
    ) == [
        (1, at(0).date(), 0, 2, 1.0),
        (1, at(0).date(), 2, 1, 0.5),
        (1, at(7).date(), 0, 1, 1.0),
    ]


def test_spike_must_exceed_five_times_baseline(spark, source):
    days = [0] * 56 + [14] * 20
    log = [activity(n, day, workspace_id="even") for n, day in enumerate(days)]
    log += [
        activity(-1 - n, day, workspace_id="over") for n, day in enumerate([*days, 14])
    ]
    spikes_df = queries.activity_spikes(spark, source(activity_log=log))
    assert collect_sorted_tuples(spikes_df) == [("over", at(14).date(), 21, 4.0)]


def test_activity_uses_workspace_region_as_of_event_time(spark, source):
    assignments = [
        record(1, 1, workspace_id="w", capacity_id="c"),
        record(2, 3, workspace_id="w"),
    ]
    source_dir = source(
        activity_log=[activity(n, day=n // 3) for n in range(12)],
        workspace_extracts=assignments,
        capacity_extracts=[record(1, capacity_id="c", region_name="North")],
        region_catalog=[{"region_name": "North", "continent": "Upper"}],
    )
    by_region_df = queries.activity_by_region(spark, source_dir)
    daily_rows = collect_sorted_tuples(
        by_region_df, "activity_date", "region_name", "activities"
    )
    assert [row[1:] for row in daily_rows] == [
        (None, 3),
        ("North", 3),
        ("North", 3),
        (None, 3),
    ]


def test_active_time_is_split_at_midnight_and_weighted_by_capacity_units(spark, source):
    states = [(0.75, "C2", "Active"), (1.25, "C8", "Active"), (1.5, "C8", "Paused")]
    extracts = [
        record(n, day, capacity_id="c", sku=sku, state=state)
        for n, (day, sku, state) in enumerate(states)
    ]
    hours_df = queries.capacity_unit_hours(spark, source(capacity_extracts=extracts))
    assert collect_sorted_tuples(hours_df, "active_hours", "unit_hours") == [
        (6.0, 12.0),
        (12.0, 60.0),
    ]


def test_adjacent_refreshes_do_not_overlap(spark, source):
    runs = [refresh(1, "a", 20, 22), refresh(2, "b", 22, 26), refresh(3, "c", 25, 27)]
    peaks_df = queries.refresh_concurrency(spark, source(refreshable_extracts=runs))
    assert collect_sorted_tuples(peaks_df, "peak", "peak_at", "busy_seconds") == [
        (1, at(hours=20), 4 * 3600.0),
        (2, at(hours=25), 3 * 3600.0),
    ]


def test_cancelled_run_neither_extends_nor_breaks_failure_streak(spark, source):
    statuses = ["Failed", "Cancelled", "Failed", "Completed", "Failed"]
    runs = [
        refresh(n, "m", n, n, status, error_code=f"E{n}")
        for n, status in enumerate(statuses)
    ]
    streaks_df = queries.refresh_failure_streaks(
        spark, source(refreshable_extracts=runs)
    )
    assert collect_sorted_tuples(streaks_df) == [
        ("m", at(), at(hours=2), 2, "E2", at(hours=3))
    ]


def test_data_is_stale_from_end_of_failed_refresh_until_next_success(spark, source):
    views = [
        (1, "report"),
        (2, "report"),
        (3, "m"),
        (4, "other"),
        (5, "board"),
        (6, "report"),
    ]
    report = {"artifact_id": "report", "upstream_ids": ["m", "m", "board"]}
    dashboard = {"artifact_id": "board", "upstream_ids": ["report"]}
    source_dir = source(
        refreshable_extracts=[refresh(1, "m", 0, 2, "Failed"), refresh(2, "m", 4, 6)],
        workspace_scans=[record(1, workspace_id="w", artifacts=[report, dashboard])],
        activity_log=[
            activity(n, created_at=at(hours=n), artifact_id=artifact_id)
            for n, artifact_id in views
        ],
    )
    assert collect_sorted_tuples(queries.stale_data_views(spark, source_dir)) == [
        ("m", at().date(), 3, 1)
    ]


def test_flags_missing_non_member_and_inactive_owners(spark, source):
    owners = {"fine": " ANN@a.example", "blank": " ", "gone": "cy", "idle": "bob"}
    scan = {
        "members": [{"user_id": "ann@a.example"}, {"user_id": "Bob"}],
        "artifacts": [
            {"artifact_id": name, "owner_id": owner} for name, owner in owners.items()
        ],
    }
    source_dir = source(
        workspace_scans=[record(1, workspace_id="w", **scan)],
        activity_log=[activity(1, day=1), activity(2, day=0, user_id="bob")],
    )
    ownerless_df = queries.ownerless_artifacts(
        spark, source_dir, report_day=at(31).date()
    )
    assert collect_sorted_tuples(ownerless_df, "artifact_id", "reason") == [
        ("blank", "no_owner"),
        ("gone", "not_a_member"),
        ("idle", "inactive"),
    ]


def test_freshness_reports_lag_when_tenant_extracts_stop(spark, source):
    tenant_days = [(1, 0), (1, 0.5), (1, 1), (1, 8), (2, 3)]
    extracts = [
        record(n, day, tenant_id=tenant) for n, (tenant, day) in enumerate(tenant_days)
    ]
    assert collect_sorted_tuples(
        queries.extract_freshness(spark, source(capacity_extracts=extracts))
    ) == [
        (1, "capacities", 3, 7, at(8).date(), 0),
        (2, "capacities", 1, None, at(3).date(), 5),
    ]


def test_capacity_overrides_only_delegated_settings(spark, source):
    settings = [
        {"settingName": name, "enabled": False, "delegated": name == "a"}
        for name in "ab"
    ]
    overrides = [{"settingName": name, "enabled": True} for name in "abc"]
    source_dir = source(
        capacity_extracts=[record(1, capacity_id="c")],
        extract_pages=[
            extract_page(1, 0, "tenant_settings", *settings),
            extract_page(
                2, 0, "delegated_settings", {"capacityId": "c", "overrides": overrides}
            ),
            extract_page(3, 7, "delegated_settings"),
            extract_page(4, 7, "delegated_settings") | {"body": None},
        ],
    )
    effective_df = queries.effective_capacity_settings(spark, source_dir)
    assert collect_sorted_tuples(
        effective_df, "setting_name", "enabled", "decided_by"
    ) == [
        ("a", True, "capacity"),
        ("b", False, "tenant"),
    ]
