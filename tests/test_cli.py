import re

import pytest

from tenantlens.cli import main
from tenantlens.plans.deployment.connections import CONNECTION_NAMES
from tenantlens.sinks.catalog import read_table
from tests.support import (
    activity,
    item,
    manifest,
    record,
    make_source_df,
    collect_sorted_tuples,
)


@pytest.fixture
def run(lake, source):
    definition = {"table": "facts", "create_sql": "CREATE TABLE facts (id BIGINT)"}
    source_dir = source(
        activity_log=[activity(1), activity(2, day=1)],
        manifests=[manifest(1, [item("a", "A")], table_definitions=[definition])],
    )
    common_args = [
        "--source",
        source_dir,
        "--lakehouse",
        lake.root,
        "--database",
        lake.database,
    ]
    return lambda *args: main([*args, *common_args])


def test_load_rebuild_and_reconcile(lake, run, capsys):
    run("load", "--initial", "--extracts", "activities")
    run("rebuild", "--first-day", "2025-03-04", "--last-day", "2025-03-09")
    assert collect_sorted_tuples(read_table(lake, "activities"), "activity_id") == [
        (1,),
        (2,),
    ]
    run("reconcile")
    assert re.search(r"unaccounted\|[-+\s]+\Z", capsys.readouterr().out)


def test_deploy_requires_both_connections(lake, run, capsys):
    first, second = (
        ["--connection", name, "https://a.example", "a"] for name in CONNECTION_NAMES
    )
    with pytest.raises(SystemExit):
        run("deploy", *first)
    run("deploy", *first, *second, "--create-tables")
    assert "install" in capsys.readouterr().out
    assert read_table(lake, "facts").columns == ["id"]


def test_stream(spark, lake, run, capsys):
    lake.write_json(
        "inbox", make_source_df(spark, "activity_log", [activity(1, operation="Share")])
    )
    run(
        "stream", "operation_trend", "--landing", lake.path("inbox"), "--format", "json"
    )
    assert "Share" in capsys.readouterr().out
    assert collect_sorted_tuples(read_table(lake, "operation_trend"), "operation") == [
        ("Share",)
    ]


def test_status(run, capsys):
    run("status")
    assert re.search(r"activities\| +0\| +0\| +2\| +0\|", capsys.readouterr().out)


def test_published_reports_and_curated_tables_can_be_joined_from_a_new_catalog(
    spark, lake, run
):
    run("load", "--extracts", "activities")
    run("publish", "tenant_overview")
    statement = (
        "SELECT activity_id, users FROM activities NATURAL JOIN report_tenant_overview"
    )
    lakehouse_args = ["--lakehouse", lake.root, "--database", f"{lake.database}_new"]
    try:
        main(["sql", statement, *lakehouse_args, "--output", lake.path("joined")])
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert collect_sorted_tuples(lake.read_parquet("joined")) == [(1, 1), (2, 1)]


def test_query(lake, source):
    source_dir = source(activity_log=[activity(1), activity(2)])
    main(
        [
            "query",
            "activity_trend",
            "--source",
            source_dir,
            "--output",
            lake.path("trend"),
        ]
    )
    assert collect_sorted_tuples(lake.read_parquet("trend"), "activities", "users") == [
        (2, 1)
    ]


def test_query_accepts_parameters(lake, source):
    scan = record(1, workspace_id="w", artifacts=[{"artifact_id": "a"}])
    source_dir = source(
        activity_log=[activity(1, artifact_id="a")], workspace_scans=[scan]
    )
    command = [
        "query",
        "unused_artifacts",
        "--source",
        source_dir,
        "--output",
        lake.path("unused"),
    ]
    main([*command, "--set", "report_day=2025-03-06", "--set", "days=2"])
    assert collect_sorted_tuples(lake.read_parquet("unused"), "idle_days") == [(3,)]


@pytest.mark.parametrize("setting", ["weeks=2", "days=many", "source_dir=elsewhere"])
def test_query_rejects_invalid_parameter(setting):
    with pytest.raises(SystemExit):
        main(["query", "unused_artifacts", "--source", "nowhere", "--set", setting])


def test_reports_and_model_run_without_source_after_scheduled_run(lake, run, capsys):
    date_args = ["--first-day", "2025-03-04", "--last-day", "2025-03-04"]
    lakehouse_args = ["--lakehouse", lake.root, "--database", lake.database]
    run("schedule", *date_args)
    run("reload", *date_args)
    report_df = read_table(lake, "period_reports")
    assert collect_sorted_tuples(report_df, "activities", "previous_activities") == [
        (1, 1)
    ]

    main(
        [
            "query",
            "tenant_overview",
            *lakehouse_args,
            *date_args,
            "--output",
            lake.path("overview"),
        ]
    )
    assert collect_sorted_tuples(lake.read_parquet("overview"), "activities") == [(1,)]
    main(["model", *lakehouse_args])
    assert read_table(lake, "fact_activity").count() == 2

    capsys.readouterr()
    main(["superseded", *lakehouse_args])
    assert capsys.readouterr().out == ""
