import random

import pytest

from tenantlens.llm.repeated_lines import (
    LineDedupIndex,
    drop_repeated_lines,
    hash_lines,
)
from tenantlens.sinks.files import Journal
from tests.llm.corpus import TEXTS_SCHEMA, make_df, reference_line_results, random_text
from tests.support import (
    assert_same_rows,
    explain_plan,
    session_settings,
    collect_sorted_tuples,
    watching_writes,
)


@pytest.mark.parametrize("batches", [1, 4, 10])
def test_line_dedup_matches_reference_for_any_batch_count(spark, batches):
    rng = random.Random(1)
    line_pool = [
        *(random_text(rng, 11) for _ in range(60)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "",
    ]
    formatters = [str, str.title, " \t{}\r".format, "\xa0{}".format]

    def make_text() -> str:
        lines = [
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randrange(8))
        ]
        return "\n".join([*lines, *[line_pool[0]] * rng.randrange(3)])

    rows = [(doc_id, make_text()) for doc_id in range(-20, 100)]
    rows += [
        *[(7, "in one document only, but in five rows of it")] * 5,
        (None, line_pool[0]),
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "\n\n"),
        (50, "\n".join([line_pool[0], "short"] * 20_000)),
    ]
    deduplicated_df = drop_repeated_lines(make_df(spark, rows), batches=batches)
    assert_same_rows(
        collect_sorted_tuples(deduplicated_df), reference_line_results(rows)
    )


def test_index_compacts_runs_and_adds_batches_idempotently(
    spark, tmp_path, monkeypatch
):
    def make_lines_df(doc_id: int):
        return hash_lines(
            make_df(spark, [(doc_id, f"common\nown {doc_id}")]), min_length=1
        )

    def add_batch(doc_id: int) -> None:
        LineDedupIndex(spark, str(tmp_path), 3, runs_per_level=2).add(
            f"day {doc_id}", make_lines_df(doc_id)
        )

    def simulate_crash(*_, **__):
        raise OSError("lost before the batch was recorded")

    index = LineDedupIndex(spark, str(tmp_path), 3)
    for doc_id in (1, 2, 2):
        add_batch(doc_id)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", simulate_crash)
        add_batch(3)
    assert index.repeated(make_lines_df(2)).isEmpty()

    for doc_id in (3, 4, 5):
        with session_settings(spark, {"spark.sql.shuffle.partitions": doc_id}):
            add_batch(doc_id)
    assert collect_sorted_tuples(index.repeated(make_lines_df(2)), "keeper") == [(1,)]
    assert [
        spark.read.parquet(run_dir).count() for run_dir in index.current_folders()
    ] == [5, 1]
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="up to 3"):
        LineDedupIndex(spark, str(tmp_path), 4).repeated(make_lines_df(2))


def test_batch_merge_does_not_shuffle_existing_runs(spark, tmp_path):
    index = LineDedupIndex(spark, str(tmp_path), 1)
    plans = []
    with watching_writes(lambda df: plans.append(explain_plan(df))):
        for doc_id in (1, 2):
            index.add(
                str(doc_id),
                hash_lines(make_df(spark, [(doc_id, "line")]), min_length=1),
            )
    assert "SortMergeJoin LeftAnti" in plans[-1] and "Bucketed: true" in plans[-1]


def test_handles_column_collisions_and_empty_input(spark):
    docs_df = make_df(
        spark, [(1, "a\nb", "x", "y")], f"{TEXTS_SCHEMA}, lines string, n_lines string"
    )
    assert collect_sorted_tuples(drop_repeated_lines(docs_df)) == [
        (1, "a\nb", "x", 2, 0)
    ]
    assert drop_repeated_lines(make_df(spark, [])).isEmpty()
