"""Tests for how often jobs shuffle and write their main datasets. All test data is synthetic."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.operators import placement
from tenantlens.plans.deployment.rewriting import rewrite_in_order
from tenantlens.plans.loads.activities import ACTIVITIES, ActivityLoad
from tenantlens.plans.loads.job import run_loads
from tenantlens.plans.loads.retention import ActivityRetention
from tenantlens.plans.loads.scans import ARTIFACTS, ScanLoad
from tenantlens.plans.reports.model import MODELLED_EXTRACTS, publish_model
from tenantlens.sinks.catalog import read_table
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import ScratchFolder, materialize
from tests.support import (
    activity,
    at,
    explain_plan,
    record,
    session_settings,
    collect_sorted_tuples,
    watching_writes,
)


def capture_shuffle_columns(job: Callable[[], object]) -> list[set[str]]:
    """Run the job and return the input columns of each shuffle planned for its writes."""

    def record_shuffles(df: DataFrame) -> None:
        for columns in re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df)
        ):
            shuffles.append(set(re.findall(r"(\w+)#", columns)))

    shuffles = []
    with watching_writes(record_shuffles):
        job()
    return shuffles


def test_load_shuffles_activities_once_and_preserves_spark_conf(spark, lake, source):
    load = ActivityLoad(
        lake, source(activity_log=[activity(n, day=n % 2) for n in range(4)] * 2)
    )
    original_conf = spark.conf.getAll
    shuffles = capture_shuffle_columns(load.run)
    assert (
        sum("user_id" in columns and "reason" not in columns for columns in shuffles)
        == 1
    )
    assert collect_sorted_tuples(ACTIVITIES.read(lake), "activity_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert load.read_raw().count() == 8
    assert spark.conf.getAll == original_conf


def test_skewed_group_is_partitioned_evenly_and_size_hints_do_not_affect_result(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 1000)
    unique_df = spark.range(6000).withColumn(
        "day", F.greatest(F.col("id") % 20, F.lit(16))
    )
    df = unique_df.union(unique_df)
    sizes_df = df.groupBy("day").agg(F.count("*").alias("rows"))

    deduplicated_df = placement.distinct_by_group(df, ["day"], "id", sizes_df)
    assert max(
        collect_sorted_tuples(
            deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) < (600,)
    for size_hints_df in (sizes_df, sizes_df.where("day = 17"), sizes_df.limit(0)):
        assert collect_sorted_tuples(
            placement.distinct_by_group(df, ["day"], "id", size_hints_df)
        ) == collect_sorted_tuples(unique_df)


def test_scan_load_lands_scans_and_deduplicates_artifacts_without_shuffle(lake, source):
    id_name_pairs = [("b", "first"), ("a", "only"), (None, "no id"), ("b", "second")]
    artifacts = [
        None,
        *({"artifact_id": key, "display_name": name} for key, name in id_name_pairs),
    ]
    scans = [
        record(1, workspace_id="w", artifacts=artifacts),
        record(2, workspace_id="empty"),
    ]
    load = ScanLoad(lake, source(workspace_scans=scans * 2))

    assert capture_shuffle_columns(lambda: load.land(load.source_rows())) == []
    shuffles = capture_shuffle_columns(load.curate_landed)
    assert all(
        "upstream_id" in columns for columns in shuffles if "artifact_id" in columns
    )
    artifacts_df = ARTIFACTS.read(lake)
    assert collect_sorted_tuples(artifacts_df, "artifact_id", "display_name") == [
        ("a", "only"),
        ("b", "first"),
    ]
    assert all(file.endswith(".zstd.parquet") for file in artifacts_df.inputFiles())


def test_large_daily_partition_is_split_into_files_by_tenant(lake, source):
    activities = [activity(n, tenant_id=n % 20) for n in range(2000)]
    ActivityLoad(lake, source(activity_log=activities)).run()
    activities_df = ACTIVITIES.read(lake)
    tenant_files_df = activities_df.select("tenant_id", F.input_file_name()).distinct()
    assert activities_df.count() == 2000
    assert tenant_files_df.count() <= 20 + 3 * len(activities_df.inputFiles())


def test_retention_rewrites_unexpired_rows_without_shuffle(spark, source):
    folder = ScratchFolder(spark)
    activities = [activity(1, day=0, published_at=at(6)), *[activity(2, day=6)] * 2]
    load = ActivityLoad(
        Lakehouse(spark, folder.absolute()), source(activity_log=activities)
    )
    load.run()
    shuffles = capture_shuffle_columns(
        lambda: ActivityRetention(load, folder.remove_inside).expire(at(5).date())
    )
    assert not any("activity_id" in columns for columns in shuffles)
    assert collect_sorted_tuples(load.read_raw(), "activity_id") == [(2,), (2,)]


def test_point_in_time_dimension_joins_shuffle_activities_once(spark, lake, source):
    source_dir = source(
        activity_log=[
            activity(n, day=n, workspace_id="w", artifact_id="a") for n in range(5)
        ],
        workspace_extracts=[
            record(1, 1, workspace_id="w", workspace_type="Workspace", capacity_id="c"),
            record(2, 4, workspace_id="w", workspace_type="Personal"),
        ],
        capacity_extracts=[
            record(n, n, capacity_id="c", sku=f"C{n}") for n in (2, 3, 4)
        ],
        workspace_scans=[record(1, workspace_id="w", artifacts=[{"artifact_id": "a"}])],
    )
    run_loads(lake, source_dir, extracts=MODELLED_EXTRACTS)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = capture_shuffle_columns(lambda: publish_model(lake))
    assert sum("activity_id" in columns for columns in shuffles) == 1

    facts_df = read_table(lake, "fact_activity").where("artifact_key != 'unknown'")
    for dimension in ("workspace", "capacity"):
        facts_df = facts_df.join(
            read_table(lake, f"dim_{dimension}"), f"{dimension}_key"
        )
    assert collect_sorted_tuples(facts_df, "activity_id", "workspace_type", "sku") == [
        (0, None, None),
        (1, "Workspace", None),
        (2, "Workspace", "C2"),
        (3, "Workspace", "C3"),
        (4, "Personal", None),
    ]


def test_chained_replacements_shuffle_documents_once(spark):
    documents_df = spark.createDataFrame(
        [
            (1, 0, "see <a>", "{}"),
            (1, 1, "plain", "{}"),
            (1, 2, None, "{}"),
            (2, 0, "<a>", "{}"),
        ],
        "deploy_id bigint, item_pos int, text string, document string",
    )
    replacements_df = spark.createDataFrame(
        [(1, 0, "<a>", "<b>"), (1, 1, "<b>", "<c>"), (1, 2, "<c>", "<d>")],
        "deploy_id bigint, map_pos int, old_id string, new_id string",
    )
    results = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = capture_shuffle_columns(
            lambda: results.append(
                materialize(rewrite_in_order(documents_df, replacements_df))
            )
        )
    assert sum("document" in columns for columns in shuffles) == 1
    assert collect_sorted_tuples(results[0].drop("document")) == [
        (1, 0, "see <d>"),
        (1, 1, "plain"),
        (1, 2, None),
        (2, 0, "<a>"),
    ]
