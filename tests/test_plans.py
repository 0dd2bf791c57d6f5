"""Test the physical plan properties that the jobs need to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from tenantlens import queries
from tenantlens.operators.documents import ENVELOPE_SENTINEL
from tenantlens.operators.joins import join_on
from tenantlens.operators.ordering import KeyOrder, running_total
from tenantlens.plans.deployment import items
from tests.support import (
    assert_scalable,
    call,
    run_checks_concurrently,
    guid,
    item,
    manifest,
    explain_plan,
    session_settings,
    watching_writes,
    write_source,
)


@pytest.fixture(scope="module")
def empty_outcomes(request, spark, tmp_path_factory):
    empty_dir = write_source(tmp_path_factory.mktemp("empty"))

    def check_query(name):
        df = getattr(queries, name)(spark, empty_dir)
        assert_scalable(df)
        if name == "load_all_extracts":
            assert df.count() == 8
        else:
            assert "SinglePartition" not in explain_plan(df)
            assert df.count() == 0

    return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", queries.QUERIES)
def test_query_handles_empty_tables_and_has_scalable_plan(empty_outcomes, name):
    empty_outcomes[name].result()


def test_listing_filter_is_pushed_down_and_each_body_is_parsed_once(spark, source):
    plan = explain_plan(queries.deploy_plan(spark, source()))
    assert "EqualTo(listing,items_before)" in plan
    first_fields = re.findall(
        r"from_json\(StructField\(content,.*?StructField\(([\w ]+)", plan
    )
    assert sorted(name for name in first_fields if name != ENVELOPE_SENTINEL) == [
        "old_workspace",
        "value",
    ]


def test_scans_prune_unused_columns_and_nested_fields(spark, source):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = explain_plan(queries.top_viewed_artifacts(spark, source()))
    schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert "display_name" in schemas
    assert not re.search("details|members|datasources|upstream_ids", schemas)


@pytest.mark.parametrize("name", ["top_viewed_artifacts", "rebind_attempts"])
def test_top_n_limit_is_applied_before_shuffle(spark, source, name):
    plan = explain_plan(getattr(queries, name)(spark, source()))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_cross_join_is_detected_in_write_plan(spark, source, monkeypatch):
    monkeypatch.setattr(
        items,
        "rewrite_in_order",
        lambda texts_df, _: texts_df.crossJoin(spark.range(2)),
    )
    with watching_writes(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        queries.deploy_items(spark, source(manifests=[manifest(1, [item("a", "A")])]))


def test_large_manifest_is_partitioned_and_texts_join_only_their_id_mappings(
    spark, source
):
    def record_search_stats(df):
        if "known" in df.columns:
            with_partition_df = df.withColumn("task", F.spark_partition_id())
            search_stats.append(
                with_partition_df.agg(
                    F.count_distinct("task"), F.sum(F.size("known"))
                ).first()
            )

    search_stats = []
    source_dir = source(
        manifests=[
            manifest(1, [item(guid(n), str(n), guid(n // 2)) for n in range(2000)])
        ],
        service_calls=[
            call(n, "item", item_pos=n, result_id=guid(n + 5000)) for n in range(2000)
        ],
    )
    with watching_writes(record_search_stats):
        queries.deploy_items(spark, source_dir)
    assert search_stats == [(spark.sparkContext.defaultParallelism, 1999)]


def test_region_lookup_uses_join_instead_of_window_over_activities(spark, source):
    plan = explain_plan(queries.activity_by_region(spark, source()))
    window_inputs = re.findall(r"\) Window\nInput \[\d+\]: (.*)", plan)
    assert window_inputs and not any(
        "created_at" in columns for columns in window_inputs
    )


def skewed_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), "id", F.sha1(F.bin("id"))
    )


def test_skewed_partition_is_split_in_join_with_aggregate(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_join_conf):
        df = skewed_rows(spark)
        joined_df = join_on(df, df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in explain_plan(joined_df)


def test_window_splits_any_number_of_hot_keys_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        df = spark.range(5000 * 40).withColumn("key", F.col("id") % 5000)
        order = KeyOrder(["key"], ["id"], F.floor(F.col("id") / 10_000))
        annotated_df = order.annotate(df, number=running_total(F.lit(1)))
        partition_count = F.count_distinct("task").alias("tasks")
        grouped_by_key = annotated_df.withColumn(
            "task", F.spark_partition_id()
        ).groupBy("key")
        key_stats_df = grouped_by_key.agg(
            partition_count, F.max("number").alias("rows")
        )
        assert key_stats_df.where("tasks >= 3 AND rows = 40").count() == 5000
