import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantlens.llm.mixing import (
    Memberships,
    classify,
    fit_domain_classifier,
    fit_sampling_rates,
    resample,
    build_sampling_plan,
    allocate_token_budget,
)
from tests.llm.corpus import TEXTS_SCHEMA, make_df, random_text
from tests.support import collect_dicts, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, domain string"
ALPHABETS = {"code": "abcde", "law": "fghij", "news": "klmno"}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    labels = list(enumerate([*ALPHABETS] * 30))
    docs = [
        (doc_id, random_text(rng, 60, ALPHABETS[domain])) for doc_id, domain in labels
    ]
    edge_case_labels = [(None, "law"), (1, None), (999, "unused")]
    return fit_domain_classifier(
        make_df(spark, docs), make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def soft_memberships(spark):
    rng = np.random.default_rng(2)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 400).tolist()
    rows = [
        (doc_id, doc_id, 1, int(rng.integers(1, 500)), posterior)
        for doc_id, posterior in enumerate(posteriors)
    ]
    schema = "doc_id long, text_hash long, repeats long, n_tokens long, posteriors array<double>"
    return Memberships(list(ALPHABETS), make_df(spark, rows, schema))


def test_classifies_unseen_single_domain_and_mixed_domain_documents(spark, classifier):
    rng = random.Random(3)
    single_domain_texts = [
        random_text(rng, 50, alphabet) for alphabet in ALPHABETS.values()
    ]
    mixed_text = f"{random_text(rng, 8, ALPHABETS['code'])} {random_text(rng, 8, ALPHABETS['law'])}"
    memberships = classify(
        make_df(spark, list(enumerate([*single_domain_texts, mixed_text]))), classifier
    )
    posteriors = np.array(
        [
            row[1]
            for row in collect_sorted_tuples(memberships.rows, "doc_id", "posteriors")
        ]
    )
    assert posteriors[:3] == pytest.approx(np.eye(3), abs=0.01)
    assert min(posteriors[3, :2]) > 0.25 and posteriors[3].sum() == pytest.approx(1)


def test_sampling_rates_meet_feasible_targets(soft_memberships):
    targets = dict.fromkeys(ALPHABETS, 20_000.0)
    fitted = fit_sampling_rates(soft_memberships, targets, max_rate=4)
    assert fitted.tokens(F.col("rate")) == pytest.approx(targets, rel=0.005)
    assert fitted.tokens(F.col("copies")) == pytest.approx(targets, rel=0.2)
    rates = collect_sorted_tuples(fitted.rows, "rate", "copies")
    assert rates[0][0] == 0 and 1 < rates[-1][0] <= 4
    assert all(abs(rate - copies) < 1 for rate, copies in rates)


def test_infeasible_targets_yield_least_squares_rates(soft_memberships):
    targets = np.array([5_000.0, 40_000.0, 5_000.0])
    fitted = fit_sampling_rates(
        soft_memberships, dict(zip(ALPHABETS, targets.tolist(), strict=True))
    )
    rows = collect_dicts(fitted.rows)
    tokens = np.array([np.multiply(row["posteriors"], row["n_tokens"]) for row in rows])
    domain_totals = tokens.sum(axis=0)
    reference_rates = np.zeros(len(rows))
    for index in list(range(len(rows))) * 100:
        gradient = tokens[index] @ (
            (reference_rates @ tokens - targets) / domain_totals
        )
        reference_rates[index] = np.clip(
            reference_rates[index]
            - gradient / (tokens[index] ** 2 / domain_totals).sum(),
            0,
            1,
        )

    def compute_loss(rates):
        return ((rates @ tokens - targets) ** 2 / domain_totals).sum()

    assert compute_loss(np.array([row["rate"] for row in rows])) <= 1.02 * compute_loss(
        reference_rates
    )


def test_budget_above_domain_limit_is_redistributed():
    limits = {"code": 10.0, "law": 500.0, "news": 500.0, "spam": 500.0}
    targets = allocate_token_budget(
        {"code": 2, "law": 2, "news": 1, "absent": 5}, 100, limits
    )
    assert targets == pytest.approx({"code": 10, "law": 60, "news": 30, "spam": 0})


def test_handles_edge_case_rows_and_column_name_collisions(spark, classifier):
    long_text = random_text(random.Random(4), 200_000, ALPHABETS["law"])
    rows = [
        (None, None, 7),
        (1, "", 7),
        (2, "klm nok", 7),
        (2, "klm nok", 7),
        (2, long_text, 7),
    ]
    docs_df = make_df(spark, rows, f"{TEXTS_SCHEMA}, copies int")
    memberships = classify(docs_df, classifier)
    doubled_targets = {
        domain: 2 * n_tokens for domain, n_tokens in memberships.tokens().items()
    }
    fitted = fit_sampling_rates(memberships, doubled_targets, max_rate=2)
    assert collect_sorted_tuples(
        build_sampling_plan(fitted), "doc_id", "n_tokens", "domain"
    ) == [
        (None, 0, "code"),
        (1, 0, "code"),
        (2, 2, "news"),
        (2, 2, "news"),
        (2, 200_000, "law"),
    ]
    assert collect_sorted_tuples(resample(docs_df, fitted)) == collect_sorted_tuples(
        docs_df.union(docs_df)
    )


def test_handles_empty_tables(spark):
    empty_df = make_df(spark, [])
    untrained_classifier = fit_domain_classifier(
        empty_df, make_df(spark, [], LABELS_SCHEMA)
    )
    assert build_sampling_plan(
        fit_sampling_rates(classify(empty_df, untrained_classifier), {})
    ).isEmpty()
    fitted = fit_sampling_rates(
        classify(make_df(spark, [(1, "a b c d")]), untrained_classifier), {"unknown": 1}
    )
    assert collect_sorted_tuples(build_sampling_plan(fitted), "domain", "rate") == [
        ("unknown", 0.25)
    ]
