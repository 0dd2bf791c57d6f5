"""Tests for reports that read from lakehouse tables instead of source extracts."""

import re

import pytest

from tenantlens import queries
from tenantlens.functions.times import date_range
from tenantlens.plans.loads.job import run_loads, build_lakehouse_source
from tenantlens.plans.reports.model import publish_model
from tenantlens.plans.reports.scheduled import run_schedule
from tenantlens.sinks.catalog import read_table
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sql import STATEMENTS
from tests.support import (
    activity,
    assert_matches_sql,
    assert_same_rows,
    at,
    run_checks_concurrently,
    collect_dicts,
    explain_plan,
    record,
    collect_sorted_tuples,
)

LOADING_REPORTS = {"load_and_report", "publish_reporting_model"}
REPORTS = sorted(
    {n for n, path in STATEMENTS.items() if "reports" in path.parts} - LOADING_REPORTS
)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir):
    lake = Lakehouse.temporary(spark)
    run_loads(lake, awkward_dir)
    return lake


@pytest.fixture(scope="module")
def stored_outcomes(request, spark, loaded, awkward_dir):
    lakehouse_source = build_lakehouse_source(loaded)

    def check_report(name):
        report_df = getattr(queries, name)(spark, lakehouse_source)
        if name in STATEMENTS:
            assert_matches_sql(report_df, name, awkward_dir)
        else:
            assert_same_rows(
                collect_dicts(report_df),
                collect_dicts(getattr(queries, name)(spark, awkward_dir)),
            )

    return run_checks_concurrently(request, check_report)


@pytest.mark.parametrize("name", [*REPORTS, "unusual_user_days", "activity_forecast"])
def test_lakehouse_report_matches_source_report(stored_outcomes, name):
    stored_outcomes[name].result()


def test_weekly_report_prunes_partitions_and_skips_deduplication(
    spark, loaded, awkward_dir
):
    week = date_range(at(21).date(), 7)
    trend_df = queries.activity_trend(spark, build_lakehouse_source(loaded, week))
    scanned_dates = set(
        re.findall(r"activity_date=([\d-]+)", " ".join(trend_df.inputFiles()))
    )
    assert scanned_dates and scanned_dates <= set(map(str, week))
    assert "hashpartitioning(activity_id" not in explain_plan(trend_df)

    all_rows = collect_dicts(queries.activity_trend(spark, awkward_dir))
    assert_same_rows(
        collect_dicts(trend_df),
        [row for row in all_rows if row["activity_date"] in week],
    )


def test_publish_model_preserves_referential_integrity_and_is_idempotent(loaded):
    dimension_keys = {
        f"dim_{name}": f"{name}_key"
        for name in ("workspace", "capacity", "artifact", "user")
    }
    dimension_keys["dim_calendar"] = "date_key"

    def publish_and_collect():
        publish_model(loaded)
        return {
            name: collect_dicts(read_table(loaded, name))
            for name in [*dimension_keys, *fact_tables]
        }

    fact_tables = ["fact_activity", "fact_refresh"]
    model = publish_and_collect()
    republished_model = publish_and_collect()
    for dimension, key in dimension_keys.items():
        primary_keys = [row[key] for row in model[dimension]]
        foreign_keys = {
            row[key] for fact in fact_tables for row in model[fact] if key in row
        }
        assert len(primary_keys) == len(set(primary_keys)) and foreign_keys <= set(
            primary_keys
        ) - {None}
    for name, rows in model.items():
        assert_same_rows(republished_model[name], rows)


def test_late_arriving_activity_counts_in_next_report_without_changing_previous(
    lake, source
):
    failed_refresh = {"started_at": at(8), "status": "Failed"}
    tables = {
        "workspace_extracts": [
            record(1, 1, workspace_id="w"),
            record(2, 8, workspace_id="w"),
        ],
        "refreshable_extracts": [
            record(1, 9, artifact_id="m", last_refresh=failed_refresh)
        ],
    }
    activities = [activity(1, day=6)]
    expected_first_report = [(1, 1, 1, 1, 1, 0, 1, 0, at(0).date())]
    assert (
        collect_sorted_tuples(
            run_schedule(
                lake, source(activity_log=activities, **tables), at(0).date(), 7
            )
        )
        == expected_first_report
    )

    activities += [
        activity(2, day=6, published_at=at(8)),
        activity(3, day=7, workspace_id=None),
    ]
    source_dir = source(activity_log=activities, **tables)
    assert (
        collect_sorted_tuples(run_schedule(lake, source_dir, at(0).date(), 7))
        == expected_first_report
    )
    second_report_df = run_schedule(lake, source_dir, at(7).date(), 7)
    assert collect_sorted_tuples(second_report_df) == [
        (2, 1, 1, 1, 0, 2, 0, 1, at(7).date())
    ]
    assert collect_sorted_tuples(
        read_table(lake, "daily_activity"), "activities", "users"
    ) == [(2, 1)]
    assert read_table(lake, "user_sketches").count() == 2
