"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are collapsed into one set. The `islands` module prunes sets
that provably have no neighbour and partitions the rest into initial regions, and `metric_join`
finds the links within each region.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.batches import iter_text_chunks
from tenantlens.llm.islands import (
    find_candidate_components,
    count_shared_witnesses,
    witnesses,
)
from tenantlens.llm.metric_join import similarity_join_by_region
from tenantlens.llm.shingles import compute_fingerprints, shingle_sets
from tenantlens.llm.tables import (
    DOCUMENT_KEY,
    join_findings,
    select_with_document_key,
    settle,
    flag_candidate_matches,
    anti_join_findings,
)
from tenantlens.operators.graphs import connected_components
from tenantlens.operators.joins import join_on

FINGERPRINT_COLUMNS = ("high", "low")


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, block_weight: int = 400_000
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each row of `docs` (doc_id, text).

    Two rows are linked if the Jaccard similarity of their `width`-word shingle sets is at least
    `percent`. `component_id` is the smallest id in the row's connected component, including its
    own, and `n_links` counts directly linked rows. Texts that are null or have no words are never
    linked; other duplicate rows link to each other. Rows with a null id are matched, but never
    provide a group's id. Other columns are ignored.

    `block_weight` is the number of shingles a task compares at once. It does not affect the result.
    """
    return _assign_groups(docs, width, percent, block_weight, count_links=True).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, block_weight: int = 400_000
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    Rows without links are all kept. Links are not counted, which avoids pairwise comparisons
    among near-duplicates of the same original.
    """
    groups = _assign_groups(docs, width, percent, block_weight, count_links=False)
    linked = groups.where(F.col("n_links") > 0)
    is_first = (F.col("first") == _precedence()).alias("is_first")
    key_counts = linked.groupBy(*DOCUMENT_KEY, is_first).count()
    keys_to_drop = settle(key_counts.where(~F.col("is_first") | (F.col("count") > 1)))

    # Rows with the same id and text share a key, so the anti join drops them all. Add one back.
    representatives = (
        join_findings(docs, keys_to_drop.where("is_first"), "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
    )
    return anti_join_findings(docs, keys_to_drop).union(representatives.select("row.*"))


def _precedence() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY)


def _assign_groups(
    docs: DataFrame, width: int, percent: int, block_weight: int, count_links: bool
) -> DataFrame:
    """Return each row's key, `n_shingles`, `n_links` and its group's `first` row by precedence."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = select_with_document_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "text"
    )
    fingerprints = settle(
        texts.mapInArrow(
            partial(_fingerprint_batches, width),
            "doc_id long, text_hash long, high long, low long, n_shingles long, witnesses long",
        )
    )
    distinct_sets = settle(
        fingerprints.where(F.col("n_shingles") > 0)
        .groupBy(*FINGERPRINT_COLUMNS, "n_shingles", "witnesses")
        .agg(F.min(_precedence()).alias("first"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    candidates = _get_candidate_sets(texts, distinct_sets, width, percent)
    regions = candidates.join(
        find_candidate_components(candidates, percent).withColumnRenamed(
            "island", "region"
        ),
        "set_id",
    )
    matches = settle(
        similarity_join_by_region(settle(regions), percent, block_weight, count_links)
    )

    assignments = join_on(
        fingerprints,
        _summarize_classes(distinct_sets, matches),
        FINGERPRINT_COLUMNS,
        "left",
    )
    return assignments.select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first", _precedence()).alias("first"),
    )


def _get_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return (set_id, copies, shingles), excluding sets that provably have no neighbour."""
    total_witnesses = (
        distinct_sets.agg(F.sum(F.col("witnesses") * F.col("copies"))).first()[0] or 0
    )
    unshared_witnesses = F.col("witnesses") - F.coalesce("shared", F.lit(0))
    candidates = settle(
        distinct_sets.join(
            count_shared_witnesses(texts, width, total_witnesses), "high", "left"
        )
        .where(
            100 * (F.col("n_shingles") - unshared_witnesses)
            >= percent * F.col("n_shingles")
        )
        .select("first.doc_id", "first.text_hash", "set_id", "copies")
    )
    prefiltered = flag_candidate_matches(texts, candidates).where("suspect")
    candidate_texts = join_on(prefiltered, candidates, DOCUMENT_KEY, "inner").select(
        "set_id", "copies", "text"
    )
    return settle(
        candidate_texts.distinct().mapInArrow(
            partial(_shingle_batches, width),
            "set_id long, copies long, shingles array<long>",
        )
    )


def _summarize_classes(distinct_sets: DataFrame, matches: DataFrame) -> DataFrame:
    edges = matches.select(F.col("set_id").alias("left"), F.col("root").alias("right"))
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    assignments = (
        distinct_sets.join(
            connected_components(edges).toDF("set_id", "component"), "set_id", "left"
        )
        .join(link_counts, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    representatives = assignments.groupBy("component").agg(
        F.min("first").alias("first")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return join_on(
        assignments.drop("first"), representatives, ["component"], "inner"
    ).select(*FINGERPRINT_COLUMNS, "first", n_links.alias("n_links"))


def _fingerprint_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        high, low = compute_fingerprints(sets).T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "high": high,
                "low": low,
                "n_shingles": [len(shingles) for shingles in sets],
                "witnesses": [len(witnesses(shingles)) for shingles in sets],
            }
        )


def _shingle_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        shingles = pa.ListArray.from_arrays(offsets, np.concatenate(sets))
        yield chunk.drop_columns("text").append_column("shingles", shingles)
