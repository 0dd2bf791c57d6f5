"""Tests that approximate aggregations stay within tolerance of the exact results."""

import bisect
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from tenantlens import queries
from tenantlens.plans.loads.summaries import USER_SKETCHES, merge_user_sketches
from tenantlens.plans.reports.refreshes import QUANTILES
from tenantlens.sources.activities import read_activities
from tenantlens.sql import build_equivalent_sql
from tests.support import (
    activity,
    collect_dicts,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


def count_exact_users(source_dir):
    users_by_group = defaultdict(set)
    for row in read_rows(source_dir, "activity_log"):
        name = (row["user_id"] or "").strip(" ").lower()
        if name and row["created_at"]:
            week_start = row["created_at"].date() - timedelta(
                row["created_at"].weekday()
            )
            for group in product([row["tenant_id"], None], [week_start, None]):
                users_by_group[group].add(name)
    return {group: len(names) for group, names in users_by_group.items()}


def assert_user_estimates_close(spark, source_dir):
    rows = collect_dicts(queries.approx_active_users(spark, source_dir))
    estimates = {(row["tenant_id"], row["week_start"]): row["users"] for row in rows}
    exact_counts = count_exact_users(source_dir)
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_active_users_are_within_tolerance(spark, request, tables):
    assert_user_estimates_close(spark, request.getfixturevalue(tables))


def test_high_cardinality_sketches_stay_small_and_ignore_duplicates(
    spark, lake, source
):
    activities = [
        activity(n, day=n % 2 * 7, user_id=f"u{n % 40_001}@a.example")
        for n in range(70_000)
    ]
    source_dir = source(activity_log=activities)
    assert_user_estimates_close(spark, source_dir)

    for _ in range(2):
        merge_user_sketches(lake, read_activities(spark, source_dir))
    sketches_df = USER_SKETCHES.read(lake).selectExpr(
        "length(sketch)", "hll_sketch_estimate(sketch)"
    )
    assert (
        collect_sorted_tuples(sketches_df)
        == [(pytest.approx(2**14, abs=64), pytest.approx(35_000, rel=0.03))] * 2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    durations = defaultdict(list)
    for run in run_sql(
        source_dir, build_equivalent_sql("load_refreshables")
    ).to_pylist():
        if run["status"] == "Completed" and run["duration_seconds"] is not None:
            seconds = (run["ended_at"] - run["started_at"]).total_seconds()
            for group in (run["tenant_id"], None):
                bisect.insort(durations[group], seconds)

    estimates = collect_dicts(queries.approx_refresh_percentiles(spark, source_dir))
    assert {row["tenant_id"] for row in estimates} == set(durations)
    for row in estimates:
        sorted_durations = durations[row["tenant_id"]]
        assert row["runs"] == len(sorted_durations)
        for name, quantile in QUANTILES.items():
            ranks = [
                rank
                for rank, seconds in enumerate(sorted_durations, 1)
                if seconds == row[name]
            ]
            rank_error = min(
                abs(rank - quantile * len(sorted_durations)) for rank in ranks
            )
            assert rank_error <= len(sorted_durations) / 1000 + 1
