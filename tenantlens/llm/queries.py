"""Queries that run the corpus operators on a source directory's tables with production settings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm import mixing
from tenantlens.llm.decontamination import find_contamination, flag_contamination
from tenantlens.llm.near_duplicates import find_near_duplicate_groups
from tenantlens.llm.neighbours import nearest_neighbours
from tenantlens.llm.personal_data import find_personal_data
from tenantlens.llm.repeated_lines import drop_repeated_lines
from tenantlens.llm.sharding import assign_shards, build_shared_key_links
from tenantlens.llm.tables import read_table, settle
from tenantlens.llm.toxicity import Lexicon, fit_lexicon, score_toxicity

NUM_SHARDS = 24
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# Fraction of all tokens the mixture keeps, and caps on the fraction sampled from each domain.
MIXTURE_SHARE = 0.8
DOMAIN_SHARE = 0.95
LOW_QUALITY = "low_quality"
LOW_QUALITY_SHARE = 0.6


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, source_dir, "labels").where(~is_held_out())


def fit_toxicity_lexicon(spark: SparkSession, source_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on the training labels in `source_dir`."""
    docs = read_table(spark, source_dir, "documents")
    return fit_lexicon(docs, read_training_labels(spark, source_dir))


def fit_mixture_rates(docs: DataFrame, source_dir: str) -> mixing.Memberships:
    """Fit sampling rates that favour rarer languages in `docs` and downsample low-quality text.

    The domain classifier is trained on the labelled documents in `source_dir`, with one domain per
    language and one for low quality. Each domain's target weight is the square root of its token
    count.
    """
    spark = docs.sparkSession
    source_docs = read_table(spark, source_dir, "documents")
    quality_labels = (
        read_training_labels(spark, source_dir).select("doc_id", "quality").distinct()
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labels = quality_labels.join(
        source_docs.select("doc_id", "lang"), "doc_id"
    ).withColumn("domain", domain)
    memberships = mixing.classify(
        docs, mixing.fit_domain_classifier(source_docs, labels)
    )

    token_counts = memberships.tokens()
    weights = {name: math.sqrt(count) for name, count in token_counts.items()}
    limits = {
        name: count * (LOW_QUALITY_SHARE if name == LOW_QUALITY else DOMAIN_SHARE)
        for name, count in token_counts.items()
    }
    targets = mixing.allocate_token_budget(
        weights, MIXTURE_SHARE * sum(token_counts.values()), limits
    )
    return mixing.fit_sampling_rates(memberships, targets)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    docs = read_table(spark, source_dir, "documents")
    return flag_contamination(
        docs, find_contamination(docs, read_table(spark, source_dir, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), prediction and toxic passages (start:end)."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, fit_toxicity_lexicon(spark, source_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        _listed(F.col("passages"), "start", "end").alias("passages"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, excluding self, for each vec_id divisible by 100."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts."""
    summaries = settle(
        read_table(spark, source_dir, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias(
                "size"
            ),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.unhex(F.md5("text")).alias("digest"),
        )
    )
    links = build_shared_key_links(summaries, F.col("digest"))
    return assign_shards(summaries.drop("digest"), links, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(_listed(filter_spans(*BASE_PII_KINDS), *fields), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("spans"), *fields).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, source_dir, "documents"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its remaining text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)


def domain_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of times sampled."""
    docs = read_table(spark, source_dir, "documents")
    return mixing.build_sampling_plan(fit_mixture_rates(docs, source_dir))


def _listed(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
    )
    return F.array_join(formatted, ",")
