"""Pipeline from raw documents to training shards: detoxify, deduplicate, decontaminate, mix, shard.

Each stage takes a Spark session, the previous stage's output, and the source directory containing
the labels and the benchmark. Columns outside the document schema are dropped. Rows are never
dropped for having null or empty text, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.decontamination import drop_contaminated
from tenantlens.llm.mixing import resample
from tenantlens.llm.near_duplicates import drop_near_duplicates
from tenantlens.llm.queries import NUM_SHARDS, fit_mixture_rates, fit_toxicity_lexicon
from tenantlens.llm.sharding import assign_shards, build_shared_key_links
from tenantlens.llm.tables import DOCUMENT_COLUMNS, read_table, settle
from tenantlens.llm.toxicity import drop_toxic
from tenantlens.sinks.scratch import IterationStore, scoped


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a significant toxic passage. Duplicates are all kept or all dropped."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), fit_toxicity_lexicon(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicates are all kept or all dropped."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to meet each domain's token target."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return resample(docs, fit_mixture_rates(docs, sf_dir))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, co-locating documents that have the same longest line."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            F.octet_length(line).alias("size"), F.xxhash64(line).alias("hash")
        ),
    )
    longest_lines = settle(docs.select("doc_id", F.array_max(lines).alias("longest")))
    links = build_shared_key_links(
        longest_lines, F.when(F.col("longest.size") > 0, F.col("longest.hash"))
    )
    return assign_shards(docs, links, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Once an output is written, the stage's intermediate tables and the previous output are deleted,
    so the shared directory never holds more than two stage outputs.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationStore()
    for _, stage in STAGES:
        with scoped(stage, spark, docs, sf_dir) as stage_output:
            docs = settle(stage_output, checkpoints.store)
    return docs
