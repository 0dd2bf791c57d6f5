"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-odds of toxic versus clean text, smoothed with a Dirichlet prior.
Ordinary tokens score slightly below zero, so nearby toxic tokens accumulate into a segment, and a
short toxic passage in a long text is not diluted. The top segment score of a clean text follows an
extreme-value distribution (Karlin and Altschul, 1990), which converts scores into probabilities
that are comparable across text lengths.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tenantlens.functions.columns import sum_where
from tenantlens.llm.batches import BroadcastDataclass, iter_text_chunks
from tenantlens.llm.tables import bounded_sample, settle

TOKEN_PATTERN = re.compile(r"\w+")

# A token also counts towards its prefixes, so that a rare inflection inherits its stem's score.
STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = "*"

TOXICITY_SCHEMA = (
    "toxicity double, passages array<struct<start int, end int, log_odds double>>"
)


class Segment(NamedTuple):
    """An inclusive range of positions, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of the tokens and stems that indicate toxic text.

    All other tokens score `drift`, which is negative. `density` is the fraction of tokens in toxic
    text that the lexicon covers.
    """

    log_odds: dict[str, float]
    drift: float
    density: float

    def score(self, token: str) -> float:
        """Return the highest log-odds of a lower-case token and its stems, or 0 if none is listed."""
        stem_scores = (
            self.log_odds.get(token[:length] + STEM_MARKER, 0.0)
            for length in STEM_LENGTHS
        )
        return max(self.log_odds.get(token, 0.0), *stem_scores)

    def surprise(self, score: float, num_tokens: int) -> float:
        """Normalize a segment score to the standard Gumbel scale for a text of `num_tokens` tokens.

        A clean text is expected to contain K n exp(-lambda S) segments that score at least S. For
        log-odds, lambda is 1 and K is at most the lexicon's density.
        """
        return score - math.log(self.density * num_tokens)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 20_000,
    prior: float = 1.0,
    min_z: float = 3.0,
    min_log_odds: float = 2.5,
    max_entries: int = 200_000,
) -> Lexicon:
    """Fit a lexicon on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `examples_per_class` labels are used per class. `prior` is the Dirichlet pseudo-count
    of a token, split between the classes in proportion to their size. The lexicon keeps the top
    `max_entries` tokens and stems by z-score, among those with log-odds of at least `min_log_odds`
    and a z-score of at least `min_z`. If either class has no text, the lexicon is empty and
    matches nothing.
    """
    counts = settle(_token_counts(_sample_examples(docs, labels, examples_per_class)))
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return Lexicon({}, 0.0, 0.0)

    toxic_count = F.sum("toxic") + prior * toxic_total / (toxic_total + clean_total)
    clean_count = F.sum("clean") + prior * clean_total / (toxic_total + clean_total)
    log_odds = F.log(toxic_count / toxic_total) - F.log(clean_count / clean_total)
    z = log_odds / F.sqrt(1 / toxic_count + 1 / clean_count)
    forms = counts.withColumn("form", F.explode(_token_and_stems(F.col("token"))))
    entries = settle(
        forms.groupBy("form")
        .agg(log_odds.alias("log_odds"), z.alias("z"))
        .where((F.col("log_odds") >= min_log_odds) & (F.col("z") >= min_z))
        .orderBy(F.desc("z"), "form")
        .limit(max_entries)
    )

    matched_tokens = (
        forms.join(F.broadcast(entries), "form", "left_semi").drop("form").distinct()
    )
    toxic_hits, clean_hits = matched_tokens.agg(F.sum("toxic"), F.sum("clean")).first()
    density = (toxic_hits or 0) / (toxic_total + prior)
    drift = math.log1p(-density) - math.log1p(
        -(clean_hits or 0) / (clean_total + prior)
    )
    return Lexicon(
        {row.form: row.log_odds for row in entries.collect()}, drift, density
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, significance: float = 0.001
) -> DataFrame:
    """Score the full `text` of each row and add the columns `toxicity` and `passages`.

    `passages` lists the maximal segments that, individually or jointly, would occur in a clean text
    of the same length with probability at most `significance`. Offsets are in code points, end
    exclusive. `toxicity` is between 0 and 1, and is at least 0.5 if and only if there are passages.
    A null or empty text has the minimum toxicity and no passages. Duplicate rows are preserved, and
    existing columns with those two names are replaced. No shuffle is needed.
    """
    score_columns = F.inline(
        F.array(_toxicity_column(docs.sparkSession, lexicon, significance))
    )
    return docs.drop("toxicity", "passages").select("*", score_columns)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, significance: float = 0.001
) -> DataFrame:
    """Filter `docs` to the rows whose text has no significant toxic passage."""
    return docs.where(
        F.size(_toxicity_column(docs.sparkSession, lexicon, significance)["passages"])
        == 0
    )


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], drift: float
) -> list[Segment]:
    """Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999).

    `hits` holds the positive scores by ascending position; every other position scores `drift`.
    """
    segments: list[Segment] = []
    previous_lower: list[int] = (
        []
    )  # Per segment, the nearest earlier one with a lower `before`
    total_hit_score = 0.0
    for hit_index, (position, score) in enumerate(hits):
        score_before = total_hit_score + drift * (position - hit_index)
        total_hit_score += score
        segment = Segment(position, position, score_before, score_before + score)
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= segment.before:
                candidate = previous_lower[candidate]
            if candidate < 0 or segments[candidate].after >= segment.after:
                break
            segment = segment._replace(
                first=segments[candidate].first, before=segments[candidate].before
            )
            merge_start = candidate
            candidate = previous_lower[candidate]
            del segments[merge_start:], previous_lower[merge_start:]
        segments.append(segment)
        previous_lower.append(candidate)
    return segments


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Join texts to a bounded sample of labels, which is broadcast to avoid shuffling the texts."""
    non_null_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    clean_labels = bounded_sample(
        non_null_labels.where(F.col("toxic") == 0), examples_per_class
    )
    toxic_labels = bounded_sample(
        non_null_labels.where(F.col("toxic") == 1), examples_per_class
    )
    sampled_labels = F.broadcast(clean_labels.union(toxic_labels))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("toxic", "text")
        .dropna()
    )


def _token_counts(examples: DataFrame) -> DataFrame:
    """Count each token once per (left, right) context, so duplicates and boilerplate count once."""
    contexts = examples.mapInArrow(
        _extract_token_contexts, "toxic int, token string, left string, right string"
    )
    distinct_contexts = contexts.select(
        "toxic", "token", F.hash("left", "right")
    ).distinct()
    one = F.lit(1)
    return distinct_contexts.groupBy("token").agg(
        sum_where(F.col("toxic") == 1, one).alias("toxic"),
        sum_where(F.col("toxic") == 0, one).alias("clean"),
    )


def _extract_token_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        padded = [["", *_tokenize(text), ""] for text in chunk["text"].to_pylist()]
        tokens = pa.array(padded, pa.list_(pa.string())).flatten()
        labels = np.repeat(chunk["toxic"].to_numpy(), [len(row) for row in padded])
        contexts = pa.record_batch(
            {
                "toxic": labels[1:-1],
                "token": tokens[1:-1],
                "left": tokens[:-2],
                "right": tokens[2:],
            }
        )
        yield contexts.filter(pc.not_equal(contexts["token"], ""))


def _tokenize(text: str | None) -> list[str]:
    return list(map(str.lower, TOKEN_PATTERN.findall(text or "")))


def _token_and_stems(token: Column) -> Column:
    stems = [
        F.concat(F.substring(token, 1, length), F.lit(STEM_MARKER))
        for length in STEM_LENGTHS
    ]
    return F.array(token, *stems)


def _toxicity_column(
    spark: SparkSession, lexicon: Lexicon, significance: float
) -> Column:
    result_schema = StructType.fromDDL(TOXICITY_SCHEMA)
    broadcast_lexicon = BroadcastDataclass(spark, lexicon)

    @F.arrow_udf(result_schema)
    def score_batch(texts: pa.Array) -> pa.Array:
        text_iter = (text.as_py() for text in texts)
        results = list(_score_texts(broadcast_lexicon.value, significance, text_iter))
        return pa.array(results, to_arrow_type(result_schema))

    return score_batch("text")


def _score_texts(
    lexicon: Lexicon, significance: float, texts: Iterable[str | None]
) -> Iterator[dict]:
    prefix_length = min(STEM_LENGTHS)
    prefixes = {
        form.removesuffix(STEM_MARKER)[:prefix_length] for form in lexicon.log_odds
    }
    for text in texts:
        tokens = _tokenize(text)
        hits = [
            (position, score)
            for position, token in enumerate(tokens)
            if token[:prefix_length] in prefixes and (score := lexicon.score(token))
        ]
        segments = sorted(
            find_maximal_segments(hits, lexicon.drift),
            key=lambda segment: -segment.score,
        )
        p_values = _poisson_tail_bounds(
            [lexicon.surprise(segment.score, len(tokens)) for segment in segments]
        )
        num_significant = max(
            (n for n, p_value in enumerate(p_values, 1) if p_value <= significance),
            default=0,
        )
        token_spans = (
            [match.span() for match in TOKEN_PATTERN.finditer(text)]
            if num_significant
            else []
        )
        yield {
            "toxicity": significance / (significance + min(p_values, default=1.0)),
            "passages": [
                (
                    token_spans[segment.first][0],
                    token_spans[segment.last][1],
                    segment.score,
                )
                for segment in sorted(segments[:num_significant])
            ],
        }


def _poisson_tail_bounds(normalized_scores: Sequence[float]) -> list[float]:
    """For each n, bound the probability that n segments of a clean text reach the n-th best score.

    The segment count is Poisson with mean exp(-normalized_score), which for one segment gives the
    Gumbel distribution (Karlin and Altschul, 1993). Several weak passages can therefore be jointly
    significant.
    """
    return [
        math.exp(min(0.0, -count * normalized_score - math.lgamma(count + 1)))
        for count, normalized_score in enumerate(normalized_scores, start=1)
    ]
