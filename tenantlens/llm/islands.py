"""Exact prefilters that split a corpus before the pivot partitioning of the metric-space join.

Unrelated documents are all at Jaccard distance 1 from each other and from any pivot, so the
triangle inequality cannot prune them. Two count-based filters can, with no false negatives:

- a set with too many shingles that occur in no other set has no neighbours;
- neighbours share one of their rarest shingles (prefix filtering), so the sets form connected
  components (the `island` column) with no similar pairs across components.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.batches import iter_text_chunks
from tenantlens.llm.shingles import compute_fingerprints, run_start_mask, shingle_sets
from tenantlens.llm.tables import settle
from tenantlens.operators.graphs import connected_components
from tenantlens.operators.joins import join_on

WITNESSES_PER_BUCKET = 2_000_000
MIN_BUCKETS = 256

# Sentinels: the key of a witness already known to be shared, and the owner of its marker record.
SHARED_KEY = 0
NO_OWNER = 0


def witnesses(shingles: np.ndarray) -> np.ndarray:
    """Return a sorted set's witnesses: the negative shingle hashes, sampled to test for uniqueness.

    Sampling half is enough to prove most sets have no neighbours. The rest are assumed shared.
    """
    return shingles[: np.searchsorted(shingles, 0)]


def count_shared_witnesses(
    docs: DataFrame, width: int, total_witnesses: int
) -> DataFrame:
    """Return (high, shared), an upper bound on how many of a set's witnesses occur in other sets.

    `high` is the first half of the set's fingerprint, and `total_witnesses` is the witness count of
    `docs`. Witnesses are shuffled as packed, truncated hashes. A collision can only increase a
    count, so it never excludes a set from the join.
    """
    buckets = max(MIN_BUCKETS, total_witnesses // WITNESSES_PER_BUCKET)
    packs = docs.select("text").mapInArrow(
        partial(_pack_witnesses, width, buckets),
        "bucket long, keys binary, owners binary",
    )
    counts = packs.groupBy("bucket").applyInArrow(
        _count_shared, "high long, shared long"
    )
    return counts.groupBy("high").agg(F.sum("shared").alias("shared"))


def find_candidate_components(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return (set_id, island) for the `sets` (set_id, shingles) that may have a neighbour.

    Shingles are ordered rarest first, and those occurring in exactly the same sets form one group
    (the `company` column). Two sets with Jaccard similarity of at least `threshold_pct` percent
    share a group whose suffix in each set (of length `rest`) contains their entire overlap. That
    length is at least the overlap required to match the smallest set containing the group.
    """
    size = F.size("shingles").cast("long")
    postings = sets.select(
        "set_id", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    shingle_groups = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("set_id")).alias("company"),
        )
        .where(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), "company"
    )
    prefixes = settle(
        join_on(postings, shingle_groups, ["shingle"], "inner")
        .groupBy("set_id", "size", "holders", "company")
        .count()
        .withColumn("rest", F.sum("count").over(frequency_window))
        .where(100 * F.col("rest") >= threshold_pct * F.col("size"))
        .select("set_id", "size", "rest", "company")
    )
    smallest = prefixes.groupBy("company").agg(
        F.min(F.struct("size", "set_id")).alias("smallest")
    )
    min_union_size = F.col("size") + F.col("smallest.size") - F.col("rest")
    edges = (
        join_on(prefixes, smallest, ["company"], "inner")
        .where(100 * F.col("rest") >= threshold_pct * min_union_size)
        .select(F.col("set_id").alias("left"), F.col("smallest.set_id").alias("right"))
    )
    non_roots = connected_components(edges).toDF("set_id", "island")
    return non_roots.union(non_roots.select("island", "island").distinct())


def _pack_witnesses(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack witnesses by bucket. A task emits each set once, and one marker per shared witness seen.

    This prevents bucket skew when many documents share a passage or are exact duplicates.
    """
    emitted_owners, emitted_markers = set(), set()
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        keyed_sets = zip(compute_fingerprints(sets)[:, 0].tolist(), sets, strict=True)
        by_owner = {
            owner: witnesses(s)
            for owner, s in keyed_sets
            if owner not in emitted_owners
        }
        if not by_owner:
            continue
        emitted_owners.update(by_owner)
        hashes = np.concatenate(list(by_owner.values()))
        owners = np.repeat(list(by_owner), [len(s) for s in by_owner.values()])

        distinct, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        markers = np.fromiter(
            set(distinct[counts > 1].tolist()) - emitted_markers, np.int64
        )
        emitted_markers.update(markers.tolist())
        keys = np.append(np.where(is_shared, SHARED_KEY, hashes), markers).astype(
            np.int32
        )
        salted = np.append(np.where(is_shared, hashes ^ owners, hashes), markers)
        bucket_ids = salted // 2**32 % buckets
        owners = np.append(owners, np.full(len(markers), NO_OWNER))

        order = np.argsort(bucket_ids, kind="stable")
        bucket_indices = np.split(
            order, np.flatnonzero(run_start_mask(bucket_ids[order]))
        )[1:]
        if bucket_indices:
            yield pa.record_batch(
                {
                    "bucket": [bucket_ids[indices[0]] for indices in bucket_indices],
                    "keys": [keys[indices].tobytes() for indices in bucket_indices],
                    "owners": [owners[indices].tobytes() for indices in bucket_indices],
                }
            )


def _count_shared(packs: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(packs["keys"].to_pylist()), np.int32)
    owners = np.frombuffer(b"".join(packs["owners"].to_pylist()), np.int64)
    is_unresolved = keys != SHARED_KEY
    map_matches = owners[~is_unresolved]
    keys = keys[is_unresolved]
    owners = owners[is_unresolved]

    order = np.lexsort((owners, keys))
    order = order[run_start_mask(keys[order]) | run_start_mask(owners[order])]
    group_ids = np.cumsum(run_start_mask(keys[order]))
    reduce_matches = owners[order][np.bincount(group_ids)[group_ids] > 1]

    owner_ids, shared_counts = np.unique(
        np.append(map_matches, reduce_matches), return_counts=True
    )
    return pa.table({"high": owner_ids, "shared": shared_counts})
