"""Tests for audit and profile queries against hand-computed expected results."""

import pytest

from tenantlens import queries
from tests.support import (
    activity,
    at,
    call,
    extract_page,
    item,
    listing_page,
    manifest,
    record,
    refresh,
    collect_sorted_tuples,
)

# Intentionally malformed JSON: it closes an array and an object that were never opened.
UNBALANCED_JSON = '{"items":[{"org_id":"a"}],"value":[],"client":"x"}],"x":[1'


def entry(entry_id, name):
    return {"id": entry_id, "displayName": name, "type": "Notebook"}


def test_manifest_validation_reports_all_errors(spark, source):
    items = [
        item("a", "A"),
        item("a", "A"),
        item("", None),
        item("d", "D") | {"definition": {}},
    ]
    releases = [
        manifest(1, items),
        manifest(2, []),
        manifest(3, []) | {"body": UNBALANCED_JSON},
    ]
    assert collect_sorted_tuples(
        queries.validate_manifests(spark, source(manifests=releases))
    ) == [
        (1, -1, "missing_header"),
        (1, 1, "repeated_name"),
        (1, 1, "repeated_org_id"),
        (1, 2, "missing_name"),
        (1, 2, "missing_org_id"),
        (1, 3, "no_payload"),
        (2, -1, "missing_header"),
        (2, -1, "no_items"),
        (3, -1, "unreadable"),
    ]


def test_unbalanced_json_is_rejected_across_queries(spark, source):
    source_dir = source(
        manifests=[manifest(1, []) | {"body": UNBALANCED_JSON}],
        listing_pages=[listing_page(1, "tables", []) | {"body": UNBALANCED_JSON}],
        activity_log=[activity(1, details=UNBALANCED_JSON)],
    )
    assert collect_sorted_tuples(
        queries.land_manifests(spark, source_dir), "readable"
    ) == [(False,)]
    assert collect_sorted_tuples(queries.deploy_and_upgrade(spark, source_dir)) == [
        (1, "rejected", 2, 0, 0, 0, 0)
    ]
    assert collect_sorted_tuples(
        queries.listing_completeness(spark, source_dir), "complete"
    ) == [(False,)]
    assert queries.activity_detail_fields(spark, source_dir).isEmpty()


def test_listing_is_complete_only_if_every_continuation_token_has_a_page(spark, source):
    pages = [
        listing_page(1, "tables", [], onward="t1"),
        *[listing_page(2, "tables", [], "t1", "")] * 2,
        listing_page(3, "connections", [], onward="lost"),
        listing_page(4, "connections", [], "t2"),
    ]
    assert collect_sorted_tuples(
        queries.listing_completeness(spark, source(listing_pages=pages))
    ) == [
        (1, "connections", 2, 0, True, True, ["lost"], False),
        (1, "tables", 2, 0, True, True, [], True),
    ]


def test_release_changes_compare_against_last_readable_manifest(spark, source):
    old_items = [
        item("1", "Same", "x"),
        item("2", "Edited", "x", "y"),
        item("3", "Gone"),
    ]
    new_items = [
        item("9", "Same", "x"),
        item("2", "Edited", "x", "z"),
        item("4", "New"),
    ]
    releases = [
        manifest(1, old_items),
        manifest(2, []) | {"body": "{"},
        manifest(3, new_items),
    ]
    changes_df = queries.release_changes(spark, source(manifests=releases))
    assert collect_sorted_tuples(
        changes_df, "display_name", "previous_deploy_id", "change"
    ) == [
        ("Edited", 1, "changed"),
        ("Gone", 1, "dropped"),
        ("New", 1, "added"),
    ]


def test_deployment_audit_reports_verdicts_and_unmanaged_items(spark, source):
    names = ["absent", "created", "kept", "lost", "other_id"]
    before = [
        entry("k", "kept"),
        entry("twin", "kept"),
        entry("l", "lost"),
        entry("o", "other_id"),
    ]
    after = [entry("c", "created"), entry("k", "kept"), entry("p", "other_id")]
    source_dir = source(
        manifests=[manifest(1, list(map(item, names, names)))],
        listing_pages=[
            listing_page(1, "items_before", [*before, entry("s", "stranger")]),
            listing_page(2, "items_after", after),
        ],
    )
    verdicts = collect_sorted_tuples(
        queries.verify_deployments(spark, source_dir), "item_pos", "verdict"
    )
    assert verdicts == list(enumerate(names))
    unmanaged = collect_sorted_tuples(
        queries.unmanaged_items(spark, source_dir), "item_id", "reason"
    )
    assert unmanaged == [("s", "not_in_manifest"), ("twin", "shadowed")]


def test_deployment_timeline_deduplicates_calls(spark, source):
    calls = [
        call(10 * n, "item", status_code=code)
        for n, code in enumerate([201, 429, None])
    ]
    timeline_df = queries.deployment_timeline(spark, source(service_calls=calls * 2))
    assert collect_sorted_tuples(timeline_df) == [
        (1, "item", 3, 1, 0, 0, 1, at(), at(seconds=20), 20.0)
    ]


def test_refresh_health_uses_median_duration_of_completed_runs(spark, source):
    runs = [
        refresh(1, "a", 0, 1),
        refresh(2, "b", 0, 4),
        refresh(3, "c", 0, 9, "Cancelled"),
    ]
    runs += [
        refresh(4 + n, code, n, 20, "Failed", error_code=code)
        for n, code in enumerate("ZYZ")
    ]
    health_df = queries.refresh_health(spark, source(refreshable_extracts=runs))
    assert collect_sorted_tuples(health_df) == [
        ("c", at().date(), 6, 2, 3, 0.6, 2.5 * 3600, "Z")
    ]


def test_artifact_changes_skip_scans_with_null_artifacts(spark, source):
    def make_scan(day, **names):
        artifacts = [
            {"artifact_id": key, "display_name": name} for key, name in names.items()
        ]
        return record(day, day, workspace_id="w", artifacts=artifacts or None)

    first = make_scan(1, same="S", named="Old", gone="G")
    last = make_scan(3, same="S", named="New", new="N")
    scans = [first, make_scan(2), last]
    changes_df = queries.artifact_changes(spark, source(workspace_scans=scans))
    assert collect_sorted_tuples(changes_df) == [
        ("w", at(3), "gone", "removed", "G", None),
        ("w", at(3), "named", "renamed", "Old", "New"),
        ("w", at(3), "new", "added", None, "N"),
    ]


def test_tenant_setting_changes_ignore_security_group_order(spark, source):
    states = [(True, ["a", "b"]), (True, ["b", "a", "a"]), (False, ["b", "c"])]
    entries = [
        {"settingName": "S", "enabled": enabled, "securityGroups": groups}
        for enabled, groups in states
    ]
    pages = [
        extract_page(day, day, "tenant_settings", setting)
        for day, setting in enumerate(entries)
    ]
    changes_df = queries.tenant_setting_changes(spark, source(extract_pages=pages))
    assert collect_sorted_tuples(changes_df) == [
        (1, "S", at(2), True, False, ["c"], ["a"])
    ]


def test_workspace_and_artifact_profiles(spark, source):
    artifacts = [
        {"artifact_id": name, "artifact_type": "SemanticModel"}
        for name in ("m", "m", "idle")
    ]
    activity_fields = {
        "artifact_id": "m",
        "details": '{"durationMs":30,"export":{"rowCount":7}}',
    }
    source_dir = source(
        workspace_extracts=[
            record(1, workspace_id="w", state="Active", capacity_id="c")
        ],
        capacity_extracts=[record(1, capacity_id="c", sku="C8")],
        workspace_scans=[record(1, workspace_id="w", artifacts=artifacts)],
        refreshable_extracts=[refresh(1, "m", 0, 1, "Failed") | {"workspace_id": "w"}],
        activity_log=[
            *[activity(1, **activity_fields)] * 3,
            activity(2, 1, user_id="Bob", succeeded=False, **activity_fields),
            activity(3, 2, user_id=" bob"),
        ],
    )
    type_counts = [{"artifact_type": "SemanticModel", "artifacts": 2}]
    expected_profile = ("w", None, "Active", "c", "C8", type_counts, 3, at(2), "bob", 1)
    assert collect_sorted_tuples(queries.workspace_profile(spark, source_dir)) == [
        expected_profile
    ]
    measures = [
        "activities",
        "users",
        "failures",
        "mean_duration_ms",
        "exported_rows",
        "refreshes",
    ]
    assert collect_sorted_tuples(
        queries.artifact_profile(spark, source_dir), "artifact_id", *measures
    ) == [
        ("idle", 0, 0, 0, None, None, 0),
        ("m", 2, 2, 1, 30.0, 14, 1),
    ]


@pytest.fixture
def moved_dir(source):
    """Two capacities run for two days. A workspace moves between them, and another is deleted."""
    assignments = [
        ("w", 0, "c", "Active"),
        ("w", 1, "d", "Active"),
        ("x", 0, "c", "Deleted"),
    ]
    return source(
        capacity_extracts=[
            record(n, 2 * (n % 2), capacity_id="cd"[n // 2], sku="C2", state="Active")
            for n in range(4)
        ],
        workspace_extracts=[
            record(
                n, day, workspace_id=workspace_id, capacity_id=capacity_id, state=state
            )
            for n, (workspace_id, day, capacity_id, state) in enumerate(assignments)
        ],
        activity_log=[
            activity(n, n / 2, details='{"durationMs":600000}') for n in (0, 1, 1, 2)
        ],
        refreshable_extracts=[refresh(1, "m", 23.5, 24.5) | {"workspace_id": "x"}],
    )


def test_activities_are_attributed_to_capacity_at_event_time(spark, moved_dir):
    efficiency_df = queries.capacity_efficiency(spark, moved_dir)
    columns = ["capacity_id", "unit_hours", "workspaces", "activities"]
    assert collect_sorted_tuples(efficiency_df, *columns) == [
        ("c", 96.0, 0, 2),
        ("d", 96.0, 1, 1),
    ]


def test_chargeback_allocates_each_unit_hour_once(spark, moved_dir):
    assert collect_sorted_tuples(queries.capacity_chargeback(spark, moved_dir)) == [
        ("c", at(0).date(), "w", 1200.0, 12.0),
        ("c", at(0).date(), "x", 3600.0, 36.0),
        ("c", at(1).date(), None, 0.0, 48.0),
        ("d", at(0).date(), None, 0.0, 48.0),
        ("d", at(1).date(), "w", 600.0, 48.0),
    ]
