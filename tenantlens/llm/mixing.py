"""Resample a corpus to target domain weights, using soft domain membership.

A naive Bayes classifier, fitted on a labelled table, computes each document's domain posteriors.
Projected gradient descent then fits one sampling rate per document, so that each domain's expected
token count meets its target. The rates stay in Spark; each step collects one sum per domain.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array, sum_where
from tenantlens.llm.tables import (
    DOCUMENT_KEY,
    bounded_sample,
    deterministic_uniform,
    join_findings,
    select_with_document_key,
    settle,
)
from tenantlens.sinks.scratch import IterationStore

# Number of feature-hashing buckets. Together with MAX_DOMAINS, this bounds the model size.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64
UNKNOWN_DOMAIN = "unknown"

# Each pass recomputes every gradient step since the rates were last checkpointed.
CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model: domain `priors` and per-feature `evidence`, in the same domain order."""

    priors: dict[str, float]
    evidence: DataFrame


@dataclass(frozen=True)
class Memberships:
    """One row per document key, with `repeats`, `n_tokens` and `posteriors` in `domains` order."""

    domains: list[str]
    rows: DataFrame

    def tokens(self, rate: Column | None = None) -> dict[str, float]:
        """Return the expected token count per domain when sampling at `rate` (1 by default)."""
        token_count = (
            F.col("n_tokens") * F.col("repeats") * (1 if rate is None else rate)
        )
        sums = [
            F.sum(token_count * F.col("posteriors")[index])
            for index in range(len(self.domains))
        ]
        totals = self.rows.agg(*sums).first()
        return {
            name: total or 0.0 for name, total in zip(self.domains, totals, strict=True)
        }


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Fit a classifier on the documents for up to `max_examples` rows of `labels` (doc_id, domain).

    Label rows with nulls are ignored. If there are no labelled words, the only domain is 'unknown'.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "domain").dropna(), max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    counts = settle(
        examples.select("domain", F.posexplode(_tokenize()).alias("position", "word"))
        .groupBy("domain", _hash_feature())
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("position") == 0).alias("documents"),
        )
    )
    domain_totals = sorted(
        counts.groupBy("domain").sum("uses", "documents").take(MAX_DOMAINS + 1)
    )
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains")
    domain_totals = domain_totals or [(UNKNOWN_DOMAIN, 1, 1)]

    # Smooth 50/50 with the overall frequencies so that one unseen word cannot rule out a domain.
    overall_freq = F.sum("uses") / sum(n_words for _, n_words, _ in domain_totals)
    domain_freqs = [
        sum_where(F.col("domain") == name, "uses") / n_words
        for name, n_words, _ in domain_totals
    ]
    evidence = F.array(*(F.log1p(freq / overall_freq) for freq in domain_freqs))
    total_docs = sum(n_docs for _, _, n_docs in domain_totals)
    return DomainClassifier(
        {name: n_docs / total_docs for name, _, n_docs in domain_totals},
        counts.groupBy("feature").agg(evidence.alias("evidence")),
    )


def classify(docs: DataFrame, classifier: DomainClassifier) -> Memberships:
    """Compute domain posteriors from each document's full `text`, tokenized on whitespace.

    Words are far from independent, so their evidence is divided by the square root of the word
    count. A null or empty text has no tokens, and its posteriors equal the priors.
    """
    words = select_with_document_key(docs, "text").select(
        *DOCUMENT_KEY, F.posexplode_outer(_tokenize()).alias("position", "word")
    )
    domain_indices = range(len(classifier.priors))
    doc_totals = (
        words.select(*DOCUMENT_KEY, "position", _hash_feature())
        .join(F.broadcast(classifier.evidence), "feature", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("repeats"),
            F.count("position").alias("words"),
            F.array(
                *(F.sum(F.col("evidence")[index]) for index in domain_indices)
            ).alias("evidence"),
        )
    )
    scale = F.sqrt(F.col("words") * F.col("repeats"))
    scores = [
        math.log(prior)
        + F.coalesce(F.try_divide(F.col("evidence")[index], scale), F.lit(0.0))
        for index, prior in enumerate(classifier.priors.values())
    ]
    classified = (
        doc_totals.withColumn("scores", F.array(*scores))
        .withColumn(
            "odds", F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
        )
        .withColumn(
            "all_odds", _sum_columns(F.col("odds")[index] for index in domain_indices)
        )
        .select(
            *DOCUMENT_KEY,
            "repeats",
            (F.col("words") / F.col("repeats")).cast("long").alias("n_tokens"),
            F.transform("odds", lambda odds: odds / F.col("all_odds")).alias(
                "posteriors"
            ),
        )
    )
    return Memberships(list(classifier.priors), settle(classified))


def allocate_token_budget(
    weights: Mapping[str, float], budget: float, limits: Mapping[str, float]
) -> dict[str, float]:
    """Allocate `budget` tokens by `weights`, redistributing any excess over a domain's limit."""
    targets = dict.fromkeys(limits, 0.0)
    active_domains = [name for name in limits if weights.get(name, 0) > 0]
    active_domains.sort(key=lambda name: limits[name] / weights[name])
    for index, name in enumerate(active_domains):
        share = weights[name] / sum(weights[other] for other in active_domains[index:])
        targets[name] = min(limits[name], share * (budget - sum(targets.values())))
    return targets


def fit_sampling_rates(
    memberships: Memberships,
    targets: Mapping[str, float],
    max_rate: float = 1.0,
    tolerance: float = 0.001,
    max_steps: int = 200,
) -> Memberships:
    """Add a per-document sampling `rate` in [0, `max_rate`], stochastically rounded to `copies`.

    The rates minimise the squared errors between each domain's expected token count and its entry
    in `targets` (0 if missing), each divided by the domain's size. Gradient descent stops when all
    targets are met within `tolerance` of that size, or when it stalls because they are infeasible.
    """
    sizes = memberships.tokens()
    nonempty_domains = [name for name, size in sizes.items() if size > 0]
    uniform_rate = sum(targets.get(name, 0) for name in nonempty_domains) / max(
        sum(sizes.values()), 1
    )
    rates = memberships.rows.withColumn(
        "rate", F.lit(float(min(uniform_rate, max_rate)))
    )

    checkpoints = IterationStore()
    prev_loss = math.inf
    for step in range(1, max_steps + 1):
        expected = Memberships(memberships.domains, rates).tokens(F.col("rate"))
        residuals = {
            name: (expected[name] - targets.get(name, 0)) / sizes[name]
            for name in nonempty_domains
        }
        loss = sum(sizes[name] * residual**2 for name, residual in residuals.items())
        converged = all(abs(residual) <= tolerance for residual in residuals.values())
        if converged or loss > (1 - tolerance) * prev_loss:
            break
        prev_loss = loss
        gradient = [residuals.get(name, 0.0) for name in memberships.domains]
        rates = rates.withColumn("rate", _projected_gradient_step(gradient, max_rate))
        if step % CHECKPOINT_INTERVAL == 0:
            rates = settle(rates, checkpoints.store)

    copies = F.floor(F.col("rate") + deterministic_uniform("mix", *DOCUMENT_KEY)).cast(
        "int"
    )
    return Memberships(memberships.domains, rates.withColumn("copies", copies))


def build_sampling_plan(sampling_rates: Memberships) -> DataFrame:
    """Return (doc_id, n_tokens, domain, posteriors, rate, copies) for each classified row.

    `domain` is the most probable domain, with ties broken by name.
    """
    domain_names = F.lit(sampling_rates.domains)
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    return _repeat_rows(sampling_rates.rows, F.col("repeats")).select(
        "doc_id",
        "n_tokens",
        F.element_at(domain_names, argmax_position).alias("domain"),
        F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        "copies",
    )


def resample(docs: DataFrame, sampling_rates: Memberships) -> DataFrame:
    """Return each row of `docs` unchanged, `copies` times. Duplicate rows share one random draw."""
    copy_overrides = sampling_rates.rows.where(F.col("copies") != 1).select(
        *DOCUMENT_KEY, "copies"
    )
    docs_with_copies = join_findings(docs, copy_overrides, "left")
    return _repeat_rows(docs_with_copies, F.coalesce("copies", F.lit(1))).select(
        "row.*"
    )


def _projected_gradient_step(residuals: Sequence[float], max_rate: float) -> Column:
    """Take one gradient step and clip the rate to [0, `max_rate`].

    Posteriors sum to 1, so any step size below 2 reduces the loss.
    """
    gradient = _sum_columns(
        F.col("posteriors")[index] * residual
        for index, residual in enumerate(residuals)
    )
    return F.least(
        F.greatest(F.col("rate") - 1.5 * gradient, F.lit(0.0)), F.lit(float(max_rate))
    )


def _tokenize() -> Column:
    return coalesce_array(F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0))


def _hash_feature() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES)).alias("feature")


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def _repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    return df.withColumn(
        "copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))
    )
