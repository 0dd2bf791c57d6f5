import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenantlens.llm.toxicity import (
    drop_toxic,
    fit_lexicon,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import TEXTS_SCHEMA, make_df, random_text, words
from tests.support import collect_dicts, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words used as placeholders for insults in these tests.
INSULTS = ["zorkish", "zorkest", "zorking", "vrumple"]


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best_span = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=None
    )
    if best_span is None or sum(scores[best_span[0] : best_span[1]]) <= 0:
        return []
    start, end = best_span
    return [
        *brute_force_segments(scores[:start], offset),
        (offset + start, offset + end - 1, sum(scores[start:end])),
        *brute_force_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    actual = [(s.first, s.last, s.score) for s in find_maximal_segments(hits, drift=-2)]
    assert actual == brute_force_segments(scores)


def make_toxic_text(rng: random.Random, num_words: int, num_insults: int) -> str:
    tokens = words(rng, num_words)
    for _ in range(num_insults):
        tokens.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def lexicon(spark):
    rng = random.Random(1)
    duplicate_text = f"an innocent bystander {make_toxic_text(rng, 100, 3)}"
    texts = [make_toxic_text(rng, 100, 3 * (doc_id % 8 == 0)) for doc_id in range(480)]
    docs = list(enumerate([*texts, *[duplicate_text] * 50, None, ""]))
    labels = [(doc_id, int(doc_id % 8 == 0 or doc_id >= 480)) for doc_id, _ in docs]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (9999, 1)]
    return fit_lexicon(
        make_df(spark, docs), make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_lexicon_generalises_from_stems_and_ignores_duplicates(lexicon):
    assert lexicon.score("zorkers") > 4
    assert lexicon.score("innocent") == lexicon.score("abc") == 0
    assert lexicon.drift < 0


def test_classifies_unseen_documents(spark, lexicon):
    rng = random.Random(2)
    docs = [
        (doc_id, make_toxic_text(rng, 120, 3 * (doc_id % 2))) for doc_id in range(100)
    ]
    for row in collect_dicts(score_toxicity(make_df(spark, docs), lexicon)):
        assert (
            (row["toxicity"] >= 0.5) == bool(row["passages"]) == bool(row["doc_id"] % 2)
        )


def test_locates_each_toxic_passage_in_very_long_text(spark, lexicon):
    rng = random.Random(3)
    first = "Zorkish abc VRUMPLE zorking zorkest"
    last = "vrumple, zorkest; zorking vrumple"
    text = f"İ😀 {random_text(rng, 100_000)} {first} {random_text(rng, 100_000)} {last}"
    (row,) = collect_dicts(score_toxicity(make_df(spark, [(1, text)]), lexicon))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        first,
        last,
    ]


def test_flags_multiple_scattered_insults_but_not_a_single_insult(spark, lexicon):
    filler_text = random_text(random.Random(4), 400)
    docs_df = make_df(
        spark, [(count, f"{filler_text} zorkish " * count) for count in (1, 4)]
    )
    scored = collect_sorted_tuples(
        score_toxicity(docs_df, lexicon), "doc_id", "passages"
    )
    assert [len(passages) for _, passages in scored] == [0, 4]


def test_handles_edge_case_rows_and_column_collisions(spark, lexicon):
    non_toxic_rows = [(None, None, "x"), (2, "", "x"), (2, "", "x"), (3, "?!", None)]
    docs_df = make_df(
        spark,
        [*non_toxic_rows, (4, " ".join(INSULTS * 500), "x")],
        f"{TEXTS_SCHEMA}, passages string",
    )
    scored_df = score_toxicity(docs_df, lexicon)
    assert scored_df.columns == ["doc_id", "text", "toxicity", "passages"]
    assert [
        round(score, 2) for (score,) in collect_sorted_tuples(scored_df, "toxicity")
    ] == [0, 0, 0, 0, 1]
    assert collect_sorted_tuples(drop_toxic(docs_df, lexicon)) == non_toxic_rows


def test_lexicon_fitted_without_labels_flags_nothing(spark):
    docs_df = make_df(spark, [(1, "zorkish vrumple")])
    empty_lexicon = fit_lexicon(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert drop_toxic(docs_df, empty_lexicon).count() == 1
    assert score_toxicity(make_df(spark, []), empty_lexicon).isEmpty()
