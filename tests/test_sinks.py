from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tenantlens.sinks.catalog import attach_tables, overwrite_table, read_table
from tenantlens.sinks.files import Location
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    materialize,
    scoped,
    staged,
)
from tenantlens.sinks.tables import MAX_LAYERS, AppendedTable, KeyedTable, MergedTable
from tenantlens.sources.inline import inline_table
from tests.support import at, collect_sorted_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
TOTALS = MergedTable("totals", "day date, amount bigint", divided_by="day")
EVENTS = AppendedTable("events", "day date, amount bigint, load_run int", day="day")


@pytest.fixture
def amounts(spark):
    return lambda *rows: spark.createDataFrame(rows, TOTALS.schema)


def add(rows):
    return rows.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent_per_run(
    lake, amounts
):
    TOTALS.upsert(lake, amounts((MONDAY, 1), (TUESDAY, 2)), add, load_run=0)
    folders_before = TOTALS.current_folders(lake)
    for _ in range(2):
        TOTALS.upsert(lake, amounts((TUESDAY, 5)), add, load_run=1)
    assert collect_sorted_tuples(TOTALS.read(lake)) == [(MONDAY, 1), (TUESDAY, 7)]
    assert len(set(folders_before) & set(TOTALS.current_folders(lake))) == 1


def test_failed_upsert_leaves_table_unchanged(lake, amounts):
    def failing_merge(rows):
        return rows.withColumn("amount", F.raise_error("stopped").cast("bigint"))

    TOTALS.upsert(lake, amounts((MONDAY, 1)), add)
    with pytest.raises(Exception, match="stopped"):
        TOTALS.upsert(lake, amounts((MONDAY, 2)), failing_merge)
    assert collect_sorted_tuples(TOTALS.read(lake)) == [(MONDAY, 1)]


def test_published_table_can_be_emptied(lake, amounts):
    TOTALS.upsert(lake, amounts((MONDAY, 1), (TUESDAY, 2)), add)
    TOTALS.publish(lake)
    assert collect_sorted_tuples(read_table(lake, "totals")) == [
        (MONDAY, 1),
        (TUESDAY, 2),
    ]
    TOTALS.replace(lake, amounts(), [MONDAY, TUESDAY])
    TOTALS.publish(lake)
    assert (
        collect_sorted_tuples(TOTALS.read(lake))
        == collect_sorted_tuples(read_table(lake, "totals"))
        == []
    )


def test_small_keyed_table_updates_do_not_rewrite_base_files(spark, lake):
    table = KeyedTable("parts", "id bigint, turn int", key=("id",))

    def replace_keys(deleted_keys, inserted_keys, version):
        df = inline_table(
            spark, [(key, version) for key in inserted_keys], table.schema
        )
        table.replace_keys(
            lake, inline_table(spark, zip(deleted_keys), "id bigint"), df
        )

    replace_keys([], [*range(30_000), None], 0)
    (base_folder,) = table.current_folders(lake)
    for version in range(1, MAX_LAYERS + 3):
        replace_keys([version, 0, None], [0, 0, None], version)
    table.publish(lake)

    assert (
        table.current_folders(lake)[0] == base_folder
        and len(table.current_folders(lake)) == 4
    )
    superseded = table.superseded_folders(lake)
    assert len(superseded) == MAX_LAYERS
    assert not any(
        file.startswith(tuple(superseded)) for file in table.read(lake).inputFiles()
    )
    expected = [
        (None, version),
        (0, version),
        (0, version),
        *[(key, 0) for key in range(version + 1, 30_000)],
    ]
    assert (
        collect_sorted_tuples(table.read(lake))
        == collect_sorted_tuples(read_table(lake, "parts"))
        == expected
    )


def test_large_keyed_table_updates_are_compacted_into_new_base(lake, amounts):
    table = KeyedTable("totals", TOTALS.schema, key=("day",))
    for _ in range(MAX_LAYERS + 1):
        table.upsert(lake, amounts((MONDAY, 1)), add)
    assert len(table.current_folders(lake)) == 1
    assert collect_sorted_tuples(table.read(lake)) == [(MONDAY, MAX_LAYERS + 1)]


def test_append_rerun_overwrites_only_its_own_rows(lake, amounts):
    EVENTS.append(lake, amounts((MONDAY, 1)), 1)
    for _ in range(2):
        EVENTS.append(lake, amounts((MONDAY, 2), (TUESDAY, 3)), 2)
    assert collect_sorted_tuples(EVENTS.read(lake)) == [
        (MONDAY, 1, 1),
        (MONDAY, 2, 2),
        (TUESDAY, 3, 2),
    ]
    assert collect_sorted_tuples(EVENTS.read(lake, [TUESDAY, WEDNESDAY])) == [
        (TUESDAY, 3, 2)
    ]


def test_replace_days_removes_all_old_rows_from_target_partitions(lake, amounts):
    EVENTS.append(lake, amounts((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)), 1)
    replacement_df = amounts((MONDAY, 8), (TUESDAY, 9)).withColumn("load_run", F.lit(2))
    EVENTS.replace_days(lake, replacement_df, [TUESDAY, WEDNESDAY])
    assert collect_sorted_tuples(EVENTS.read(lake)) == [(MONDAY, 1, 1), (TUESDAY, 9, 2)]


def test_removed_partition_is_hidden_from_sql_until_rewritten(lake, amounts):
    EVENTS.append(lake, amounts((MONDAY, 1), (TUESDAY, 2)), 1)
    for new_rows in ([], [(TUESDAY, 3)]):
        EVENTS.replace_days(
            lake, amounts(*new_rows).withColumn("load_run", F.lit(1)), [TUESDAY]
        )
        EVENTS.publish(lake)
        assert collect_sorted_tuples(read_table(lake, "events"), "day", "amount") == [
            (MONDAY, 1),
            *new_rows,
        ]


def test_tables_persist_across_catalogs(spark, lake):
    def reopen_lake(session_id):
        return Lakehouse(spark, lake.root, f"{lake.database}_{session_id}")

    overwrite_table(lake, "t", inline_table(spark, [(1, "x")], "a int, b string"))
    overwrite_table(
        reopen_lake(2), "t", inline_table(spark, [(2, "é")], "a int, c string")
    )
    attach_tables(reopen_lake(3))
    assert collect_sorted_tuples(read_table(reopen_lake(3), "t")) == [(2, None, "é")]


def test_overwrite_merges_schemas_by_name(spark, lake):
    overwrite_table(lake, "t", spark.createDataFrame([(1, "x")], "a int, b string"))
    for _ in range(2):
        df = overwrite_table(
            lake, "t", spark.createDataFrame([(True, 2)], "c boolean, a int")
        )
        assert (df.columns, collect_sorted_tuples(df)) == (
            ["a", "b", "c"],
            [(2, None, True)],
        )


def test_json_round_trip_preserves_microseconds_and_null_elements(spark, lake):
    schema = "time timestamp, parts array<struct<text string>>"
    df = spark.createDataFrame([(at(microseconds=7), [None, (None,), ("\n",)])], schema)
    lake.write_json("sample", df, compress=True)
    assert collect_sorted_tuples(
        lake.read_json("sample", schema)
    ) == collect_sorted_tuples(df)


def test_journal_persists_across_lakehouse_instances(spark, lake):
    assert lake.journal("job").last() == {}
    for step in range(11):
        lake.journal("job").record(step=step)
    assert Lakehouse(spark, lake.root).journal("job").last() == {"step": 10}


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        file = Location(spark, staged_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_scratch_folder_requires_shared_folder_setting_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=context))


def test_scope_deletes_only_files_materialized_by_its_job(spark):
    def double_ids(rows):
        return materialize(rows.select((2 * F.col("id")).alias("id")))

    input_df = materialize(spark.range(3))
    with scoped(double_ids, input_df) as scoped_df:
        temp_files = scoped_df.inputFiles()
        retained_df = materialize(scoped_df)
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert collect_sorted_tuples(input_df) == [
        (0,),
        (1,),
        (2,),
    ] and collect_sorted_tuples(retained_df) == [(0,), (2,), (4,)]
