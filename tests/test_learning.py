"""Test that the ML models beat simple baselines on held-out data without data leakage."""

import random

import numpy as np
import pytest

from tenantlens import queries
from tenantlens.sources.tables import read_source
from tenantlens.sql import build_equivalent_sql
from tests.support import (
    activity,
    at,
    collect_dicts,
    read_rows,
    record,
    run_sql,
    collect_sorted_tuples,
)

FORECAST_FROM = at(49)
TRAINED_UNTIL = at(42)


def test_forecast_beats_mean_baseline(spark, sample_dir):
    forecast_pdf = queries.activity_forecast(spark, sample_dir).toPandas()
    error = (forecast_pdf.predicted - forecast_pdf.actual).abs().sum()
    assert error <= 0.8 * (forecast_pdf.baseline - forecast_pdf.actual).abs().sum()


@pytest.mark.parametrize("part", range(3))
def test_forecast_beats_baseline_with_only_ten_tenants(spark, data_dir, part):
    log_df = read_source(spark, str(data_dir / "sf0.1"), "activity_log")
    subset_tables = {"activity_log": log_df.where(f"tenant_id % 20 = {part}")}
    forecast_pdf = queries.activity_forecast(spark, subset_tables).toPandas()
    error = (forecast_pdf.predicted - forecast_pdf.actual).abs().sum()
    assert (
        len(forecast_pdf) == 70
        and error <= 0.85 * (forecast_pdf.baseline - forecast_pdf.actual).abs().sum()
    )


def test_forecast_has_exact_counts_and_no_data_leakage(spark, awkward_dir, source):
    log = read_rows(awkward_dir, "activity_log") + [
        activity(-1, day=-400, tenant_id=77)
    ]
    log = list({row["activity_id"]: row for row in log if row["created_at"]}.values())
    training_rows = [row for row in log if row["created_at"] < FORECAST_FROM]

    forecast = collect_dicts(
        queries.activity_forecast(spark, source(activity_log=log * 2))
    )
    assert len(forecast) == 7 * len({row["tenant_id"] for row in training_rows})
    for row in forecast:
        times = [
            event["created_at"]
            for event in log
            if event["tenant_id"] == row["tenant_id"]
        ]
        assert row["actual"] == sum(
            time.date() == row["forecast_date"] for time in times
        )
        assert (
            row["baseline"] == sum(at(0) <= time < FORECAST_FROM for time in times) / 49
        )
        assert row["predicted"] >= 0

    training_only_df = queries.activity_forecast(
        spark, source(activity_log=training_rows)
    )
    assert collect_sorted_tuples(training_only_df, "predicted") == sorted(
        (row["predicted"],) for row in forecast
    )


def test_failure_risk_beats_base_rate(spark, sample_dir):
    runs_pdf = run_sql(
        sample_dir, build_equivalent_sql("load_refreshables")
    ).to_pandas()
    runs_pdf = runs_pdf[runs_pdf.status.isin(["Completed", "Failed"])]
    is_training = runs_pdf.started_at < TRAINED_UNTIL.replace(tzinfo=None)
    base_rate = (runs_pdf[is_training].status == "Failed").mean()

    scored_pdf = queries.refresh_failure_risk(spark, sample_dir).toPandas()
    assert len(scored_pdf) == (~is_training).sum()
    brier_score = ((scored_pdf.risk - scored_pdf.failed) ** 2).mean()
    assert brier_score <= 0.85 * ((base_rate - scored_pdf.failed) ** 2).mean()


@pytest.mark.parametrize("first_day", [30, 42])
def test_failure_risk_ignores_current_and_future_outcomes(spark, source, first_day):
    def predict_risks(status_by_day):
        runs = {
            day: {"started_at": at(day), "status": status}
            for day, status in status_by_day.items()
        }
        extracts = [
            record(day, day, artifact_id="m", last_refresh=runs[day]) for day in runs
        ]
        scored_df = queries.refresh_failure_risk(
            spark, source(refreshable_extracts=extracts)
        )
        return [
            risk for _, risk in collect_sorted_tuples(scored_df, "started_at", "risk")
        ]

    history = {
        day: "Failed" if day % 5 < 2 else "Completed" for day in range(first_day, 46)
    }
    risks_if_completed = predict_risks(
        history | {46: "Completed", 47: "Completed", 48: None}
    )
    risks_if_failed = predict_risks(
        history | {46: "Failed", 47: "Failed", 48: "Cancelled"}
    )
    assert len(risks_if_completed) == 6
    assert risks_if_completed[:5] == risks_if_failed[:5]
    assert all(0 < risk < 1 for risk in risks_if_completed + risks_if_failed)


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    clusters_pdf = queries.workspace_usage_clusters(spark, sample_dir).toPandas()

    def sum_squared_deviations(shares):
        points = np.stack(shares.to_numpy())
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    assert clusters_pdf.groupby("cluster_id").shares.apply(
        sum_squared_deviations
    ).sum() <= 0.3 * sum_squared_deviations(clusters_pdf.shares)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, source):
    operations = (
        ["View"] * 10 + ["Export"] * 5 + ["view", None, "Share", "Share", "Share"]
    )
    log = [
        activity(100 * workspace_index + n, workspace_id=name, operation=operation)
        for workspace_index, name in enumerate(["a", "b", None])
        for n, operation in enumerate(operations)
    ]
    source_dir = source(
        activity_log=log * 2 + [activity(-1, workspace_id="quiet")] * 30
    )
    shares = [0.5, 0.0, 0.0, 0.0, 0.25]
    clusters_df = queries.workspace_usage_clusters(spark, source_dir)
    assert collect_sorted_tuples(clusters_df) == [
        ("a", 20, shares, 0),
        ("b", 20, shares, 0),
    ]


def test_flags_injected_anomalies_but_not_steady_heavy_usage(spark, source):
    # The users and anomalies are synthetic.
    rng = random.Random(5)
    export = {"operation": "Export", "details": '{"export":{"rowCount":50000}}'}
    actions = [
        (day, {"user_id": f"user{user}"})
        for user in range(25)
        for day in range(30)
        for _ in range(rng.randint(2, 6))
    ]
    actions += [
        (day, {"user_id": "robot"} | export) for day in range(30) for _ in range(60)
    ]
    actions += [(12, {"user_id": " USER3"} | export)] * 40
    actions += [
        (20, {"user_id": "user7", "workspace_id": f"secret{n}"}) for n in range(6)
    ]
    actions += [(5, {"user_id": None} | export)] * 50
    log = [
        activity(activity_id, day, **fields)
        for activity_id, (day, fields) in enumerate(actions)
    ]
    scans = [
        record(n, workspace_id=f"secret{n}", members=[{"user_id": "boss"}])
        for n in range(6)
    ]

    source_dir = source(activity_log=log + [log[0]] * 100, workspace_scans=scans)
    ranked_df = queries.unusual_user_days(spark, source_dir)
    assert collect_sorted_tuples(
        ranked_df, "place", "user_id", "activity_date", "reason"
    ) == [
        (1, "user3", at(12).date(), "exports"),
        (2, "user7", at(20).date(), "foreign_workspaces"),
    ]


def test_every_flagged_day_is_ranked(spark, sample_dir):
    ranked_pdf = queries.unusual_user_days(spark, sample_dir, min_score=1.5).toPandas()
    assert ranked_pdf.place.max() > 100
    for _, tenant_pdf in ranked_pdf.sort_values("place").groupby("tenant_id"):
        assert tenant_pdf.place.tolist() == list(range(1, len(tenant_pdf) + 1))
        assert tenant_pdf.score.is_monotonic_decreasing
