import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantlens.llm.dimension_scan import prune_candidate_pairs
from tenantlens.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpus import make_df, brute_force_neighbours
from tests.support import assert_same_rows, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate loosely clustered vectors, with one vector duplicated in a third of the rows."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 40))[rng.integers(12, size=3000)] + rng.normal(
        size=(3000, 40)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def test_recall_against_brute_force(spark, points):
    vectors_df = make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    actual = collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df.where(F.col("vec_id") % 20 == 0))
    )
    expected = brute_force_neighbours(points, range(0, 3000, 20), 10)
    ground_truth = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [
        (score, ground_truth[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in ground_truth
    ]
    assert len(actual) == len(ground_truth) and len(hits) >= 0.93 * len(ground_truth)
    assert all(
        score == pytest.approx(expected_score, rel=1e-12)
        for score, expected_score in hits
    )


def test_exhaustive_scan_of_all_partitions_is_exact(spark, points):
    vectors_df = make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_values=40 * 300, part_values=40 * 50)
    partition_sizes = [
        size for (size,) in collect_sorted_tuples(index.parts.select(F.size("ids")))
    ]
    assert sum(partition_sizes) == len(points) and max(partition_sizes) < 200

    neighbours_df = index.search(
        vectors_df.where("vec_id < 120"), 5, len(index.part_counts), math.inf
    )
    columns = ("query_id", "rank", "vec_id", "score")
    assert_same_rows(
        collect_sorted_tuples(neighbours_df, *columns),
        brute_force_neighbours(points, range(120), 5),
    )


def test_prunes_distant_candidates_on_first_block():
    first_block = np.array([[0.1] * 8, [0.3] * 8], np.float32)
    remaining_blocks = [np.zeros((2, 8), np.float32)] * 7
    query, bound = np.zeros((1, 64)), np.ones(1)
    assert prune_candidate_pairs(query, bound, [first_block, *remaining_blocks], 3.0)[
        1
    ].tolist() == [0]
    assert prune_candidate_pairs(
        query, bound, [first_block, *remaining_blocks], math.inf
    )[1].tolist() == [0, 1]


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (5, [1, 2]),
        (3, [1, -2]),
        (4, [1, 0]),
        (None, [1, 1]),
    ]
    rows += enumerate(invalid_embeddings, start=10)
    vectors_df = make_df(
        spark, [(*row, "x") for row in rows], f"{VECTORS_SCHEMA}, score string"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 4, 0.0),
        (1, 2, 3, 2.0),
        (1, 3, 5, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).isEmpty()
