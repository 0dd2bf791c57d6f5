"""Corpus table reader and DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName
from tenantlens.operators.joins import join_on
from tenantlens.sinks.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# doc_id may be null or shared by several texts, so findings are joined back on this composite key.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 1 << 20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the `<table>.parquet` file or directory from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def select_with_document_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the document key followed by `columns`."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def flag_candidate_matches(keyed_df: DataFrame, findings: DataFrame) -> DataFrame:
    """Add a `suspect` flag for rows whose key may be in `findings`, with no false negatives.

    Broadcasts a single-hash Bloom filter so that only candidate rows need to be shuffled for the
    exact join. Above 100 million findings, the filter saturates and nearly every row is flagged.
    """
    key_hash = F.xxhash64(F.col("doc_id").cast("string"), "text_hash")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = findings.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return (
        keyed_df.withColumn("word", word_index)
        .join(F.broadcast(bloom_filter), "word", "left")
        .withColumn("suspect", F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0)
        .drop("word", "bits")
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on the document key, nesting the `docs` columns in a `row` struct to avoid collisions.

    Only rows that pass the Bloom filter are shuffled; the rest bypass the join.
    """
    findings = settle(findings)
    flagged = flag_candidate_matches(
        select_with_document_key(docs, F.struct("*").alias("row")), findings
    )
    joined = join_on(flagged.where("suspect"), findings, DOCUMENT_KEY, how)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            flagged.where(~F.col("suspect")), allowMissingColumns=True
        )
    return joined.drop("suspect")


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `findings`."""
    return join_findings(docs, findings.select(*DOCUMENT_KEY), "left_anti").select(
        "row.*"
    )


def deterministic_uniform(salt: str, *columns: ColumnOrName) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by content hash. Only about twice that many reach the sort."""
    sample_key = deterministic_uniform("sample", *df.columns)
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def settle(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize `df` and clean up its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return store(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
