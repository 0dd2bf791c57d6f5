import random

import pytest

from tenantlens.llm import decontamination
from tenantlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.llm.corpus import TEXTS_SCHEMA, make_df, random_text
from tests.support import assert_same_rows, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"

# Synthetic benchmark question written for these tests.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market with {1}, where {2} buys {4} ripe apples for the long way "
    "home. How far has the pair walked when they are back?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mary", "Tom", 3, 12, "miles")
NUMERIC_TEXT = " ".join(map(str, range(100, 120)))
SHORT_QUESTION = "what is the capital of the country north of here"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, NUMERIC_TEXT),
        (3, SHORT_QUESTION),
        (4, None),
        (5, "too short"),
    ]
    return make_df(spark, items, BENCHMARK_SCHEMA)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_detects_only_copies_and_consistently_reparameterised_variants(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    passages = {
        1: ORIGINAL_QUESTION,
        2: QUESTION_TEMPLATE.format("Ann", "Li", "Ann", "7.5", "twenty", "km"),
        3: ORIGINAL_QUESTION.lower().replace(" ", "\n"),
        4: ORIGINAL_QUESTION.upper(),
        5: " ".join(ORIGINAL_QUESTION.split()[10:24]),
        6: NUMERIC_TEXT,
        7: SHORT_QUESTION,
        8: " ".join(
            QUESTION_TEMPLATE.format("Ann", "Li", "Bob", 7, 20, "km").split()[:16]
        ),
        9: " ".join(
            QUESTION_TEMPLATE.format("Ann", "Ann", "Ann", 7, 20, "km").split()[:16]
        ),
        10: " ".join(map(str, range(500, 540))),
        11: " ".join(ORIGINAL_QUESTION.split()[12:21]),
        12: "too short",
    }
    rows = [
        (doc_id, f"{random_text(rng, 30)} {text} {random_text(rng, 30)}")
        for doc_id, text in passages.items()
    ]
    contamination_df = find_contamination(make_df(spark, rows), benchmark)
    assert collect_sorted_tuples(
        contamination_df, "doc_id", "item_id", "matched_tokens", "reparameterised"
    ) == [
        (1, 1, 30, False),
        (2, 1, 30, True),
        (3, 1, 30, False),
        (4, 1, 30, False),
        (5, 1, 14, False),
        (6, 2, 20, False),
        (7, 3, 10, False),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, benchmark):
    long_text = random_text(random.Random(2), 200_000)
    clean_rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "fine", 0),
        (3, "same id", 0),
        (4, long_text, 0),
    ]
    contaminated_rows = [
        (3, ORIGINAL_QUESTION, 1),
        (3, ORIGINAL_QUESTION, 1),
        (None, f"{long_text} {SHORT_QUESTION}. {ORIGINAL_QUESTION}", 1),
    ]
    docs_df = make_df(
        spark, clean_rows + contaminated_rows, f"{TEXTS_SCHEMA}, text_hash int"
    )
    assert_same_rows(
        collect_sorted_tuples(drop_contaminated(docs_df, benchmark)), clean_rows
    )

    flagged_df = flag_contamination(docs_df, find_contamination(docs_df, benchmark))
    assert flagged_df.count() == 8
    actual = collect_sorted_tuples(
        flagged_df.where("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    )
    assert actual == [(None, 2, 1, 1.0), (3, 1, 1, 1.0), (3, 1, 1, 1.0)]


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(make_df(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            make_df(spark, [(1, ORIGINAL_QUESTION)]),
            make_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
