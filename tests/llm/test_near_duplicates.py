import random

import pytest
from pyspark.sql import functions as F

from tenantlens.llm import metric_join
from tenantlens.llm.islands import find_candidate_components
from tenantlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    apply_random_edits,
    make_df,
    brute_force_duplicate_groups,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_text = random_text(rng, 200)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    edit_chain = [random_text(rng, 120)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    numbered_tokens = [f"w{number}" for number in range(8)]
    texts = [
        *(
            apply_random_edits(rng, base_text, rng.choice([1, 1, 2, 4, 7, 12]))
            for _ in range(80)
        ),
        *edit_chain,
        *(
            f"{boilerplate} {random_text(rng, rng.choice([3, 9, 40, 200]))}"
            for _ in range(40)
        ),
        *(random_text(rng, rng.randrange(1, 90)) for _ in range(40)),
        *[base_text] * 30,
        *(
            long_text,
            apply_random_edits(rng, long_text, 500),
            apply_random_edits(rng, long_text, 3000),
        ),
        *(
            " ".join(numbered_tokens),
            " ".join(numbered_tokens[:7]),
            " ".join(numbered_tokens[:5]),
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\x0bTWO\r\n",
            "two one",
            "É a",
            "é a",
            "É\xa0a",
        ),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        rows[7],
        (None, base_text),
        (None, "alone without an id"),
        (3, "one id, two texts"),
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_weight": 4000}, {"block_weight": 9000, "width": 2, "percent": 55}],
    ids=["default", "small blocks", "low threshold"],
)
def test_groups_and_link_counts_match_brute_force(spark, settings):
    rows = make_near_duplicate_corpus()
    similarity_settings = {
        name: value for name, value in settings.items() if name != "block_weight"
    }
    groups_df = find_near_duplicate_groups(
        make_df(spark, rows).repartition(3), **settings
    )
    assert_same_rows(
        collect_sorted_tuples(groups_df),
        brute_force_duplicate_groups(rows, **similarity_settings),
    )


def test_recursive_pivot_partitioning_preserves_all_links_in_long_chain(spark):
    sliding_window_rows = [
        (0, start, 1, list(range(start, start + 20))) for start in range(600)
    ]
    sets_df = make_df(
        spark, sliding_window_rows, f"region long, {metric_join.MEMBER_SCHEMA}"
    )
    primary_members_df = metric_join._partition_into_leaves(
        sets_df, 0.25, 20_000
    ).where("resident")
    assert collect_sorted_tuples(primary_members_df, "set_id") == [
        (start,) for start in range(600)
    ]
    assert primary_members_df.agg(F.max("level")).first()[0] >= 1

    link_counts_df = (
        metric_join.similarity_join_by_region(sets_df, 75, 20_000)
        .groupBy("set_id")
        .sum("links")
    )
    assert collect_sorted_tuples(link_counts_df) == [
        (start, min(start, 2) + min(599 - start, 2)) for start in range(600)
    ]


@pytest.mark.parametrize(
    "block_weight", [400_000, 4000], ids=["default", "small blocks"]
)
def test_deduplication_keeps_lowest_id_of_each_brute_force_group(spark, block_weight):
    rows = list(enumerate(text for _, text in make_near_duplicate_corpus()))
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows).repartition(3), block_weight=block_weight
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sorted(
        {(row[2],) for row in brute_force_duplicate_groups(rows)}
    )


def make_shingle_variants(n_changes: int, set_ids: range) -> list[tuple]:
    """Build variants of a 100-shingle set, each with `n_changes` shingles replaced by unique ones."""
    rng = random.Random(n_changes)
    base_samples = (rng.sample(range(-100, 0), 100 - n_changes) for _ in set_ids)
    return [
        (
            0,
            set_id,
            1,
            [*shared_shingles, *range(100 * set_id, 100 * set_id + n_changes)],
        )
        for set_id, shared_shingles in zip(set_ids, base_samples, strict=True)
    ]


@pytest.fixture
def no_comparisons(monkeypatch):
    def fail_on_compare(percent, primary_members, members):
        raise AssertionError("Sets were compared pair by pair")

    monkeypatch.setattr(metric_join, "_compare", fail_on_compare)


def test_counts_links_in_cluster_missing_its_base_set_without_pairwise_comparisons(
    spark, no_comparisons
):
    sets_df = make_df(
        spark,
        make_shingle_variants(6, range(2000)),
        f"region long, {metric_join.MEMBER_SCHEMA}",
    )
    joined_df = metric_join.similarity_join_by_region(sets_df, 75, 100_000)
    assert collect_sorted_tuples(joined_df) == [
        (set_id, 0, 1999) for set_id in range(2000)
    ]


def test_links_near_threshold_variants_to_base_set_without_pairwise_comparisons(
    spark, no_comparisons
):
    rows = make_shingle_variants(14, range(2000)) + make_shingle_variants(
        0, range(2000, 2001)
    )
    sets_df = make_df(spark, rows, f"region long, {metric_join.MEMBER_SCHEMA}")
    joined_df = metric_join.similarity_join_by_region(
        sets_df, 75, 100_000, count_links=False
    )
    assert collect_sorted_tuples(joined_df, "set_id", "root") == [
        (set_id, 2000) for set_id in range(2001)
    ]


def test_candidate_components_exclude_variants_just_below_threshold(spark):
    rows = (
        make_shingle_variants(0, range(1))
        + make_shingle_variants(14, range(1, 50))
        + make_shingle_variants(15, range(50, 100))
    )
    sets_df = make_df(spark, rows, f"region long, {metric_join.MEMBER_SCHEMA}")
    assert collect_sorted_tuples(find_candidate_components(sets_df, 75)) == [
        (set_id, 0) for set_id in range(50)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(2), 80)
    expected_rows = [
        (2, text, 0, 1),
        (5, None, 0, 2),
        (6, None, 0, 3),
        (None, "b", 0, 4),
        (9, "a", 0, 5),
    ]
    duplicate_rows = [
        (2, text, 0, 1),
        (3, f"{text} more", 1, 1),
        (None, text, 1, 2),
        (9, text.upper(), 1, 3),
    ]
    docs_df = make_df(
        spark, expected_rows + duplicate_rows, f"{TEXTS_SCHEMA}, text_hash int, row int"
    )
    assert_same_rows(
        collect_sorted_tuples(drop_near_duplicates(docs_df)), expected_rows
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).isEmpty()
