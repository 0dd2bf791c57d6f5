"""Approximate nearest neighbours by Euclidean distance, with an adaptive dimension scan.

Every vector goes to the list of its nearest centroid. A list is stored in parts of bounded size,
as rotated vectors in column blocks. A query first scans its nearest list, which gives it a distance
to beat, and then its other lists, where `dimension_scan` abandons most candidates early.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.batches import BroadcastDataclass
from tenantlens.llm.dimension_scan import (
    MATRIX_CELLS,
    Lists,
    top_k_per_query,
    distances,
    nearest_centroids,
    prune_candidate_pairs,
)
from tenantlens.llm.tables import bounded_sample, settle
from tenantlens.operators.picks import top_n_per_key
from tenantlens.sources.inline import empty_table

SAMPLES_PER_LIST = 24
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, probe int"


@dataclass(frozen=True)
class VectorIndex:
    """The `parts` of all `lists`, over the `vectors` (vec_id, embedding) of some `dimensions`."""

    vectors: DataFrame
    dimensions: int
    lists: BroadcastDataclass[Lists]
    parts: DataFrame
    part_counts: list[int]
    part_rows: int

    def search(
        self, queries: DataFrame, k: int, probes: int, confidence: float = 3.0
    ) -> DataFrame:
        """The `k` nearest vectors in the `probes` nearest lists of each query (vec_id, embedding).

        Gives (query_id, vec_id, score, probe, rank), where `probe` is the place of the neighbour's
        list from 0. A candidate is abandoned if it is `confidence` standard deviations too far;
        with infinity, only if it certainly is.
        """
        usable = filter_valid_vectors(queries).where(
            F.size("embedding") == self.dimensions
        )
        distinct = usable.groupBy(F.col("vec_id").alias("query_id")).agg(
            F.min(F.col("embedding").cast("array<double>")).alias("embedding")
        )
        routed = settle(
            distinct.mapInArrow(
                partial(_route_queries, self.lists, probes, k + 1),
                "query_id long, embedding array<double>, lists array<int>",
            )
        )

        def nearest(found: DataFrame) -> DataFrame:
            return top_n_per_key(found, ["query_id"], ["score", "vec_id"], k, "rank")

        def scan(bounded: DataFrame, chosen: Column) -> DataFrame:
            visits = bounded.select(
                "*", F.posexplode("lists").alias("probe", "list_id")
            )
            return self._scan(visits.where(chosen).drop("lists"), k, confidence)

        unbounded = routed.withColumn("bound", F.lit(math.inf))
        first = settle(nearest(scan(unbounded, F.col("probe") == 0)))
        bounds = first.where(F.col("rank") == k).select(
            "query_id", F.col("score").alias("bound")
        )
        bounded = routed.join(bounds, "query_id", "left").fillna(math.inf, "bound")
        return nearest(first.drop("rank").union(scan(bounded, F.col("probe") > 0)))

    def probes_for(self, recall: float, k: int, pilots: int = 200) -> int:
        """How many lists a search must probe to reach `recall`.

        It is measured on a sample of `pilots` indexed vectors, whose true neighbours are found by
        an exact scan of every list.
        """
        everything = len(self.part_counts)
        exact = self.search(
            bounded_sample(self.vectors, pilots), k, everything, math.inf
        )
        return math.ceil(exact.agg(F.percentile("probe", recall)).first()[0] or 0) + 1

    def _scan(self, visits: DataFrame, k: int, confidence: float) -> DataFrame:
        """Each part of a list meets that list's visitors in groups of bounded size."""
        groups = F.ceil(F.count("*") / self.part_rows).alias("groups")
        crowds = F.broadcast(visits.groupBy("list_id").agg(groups))  # one row per list
        last_part = _lookup_by_list_id(self.part_counts) - 1
        visitors = (
            visits.join(crowds, "list_id")
            .withColumn("group", F.pmod(F.xxhash64("query_id"), "groups"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
        )
        parts = self.parts.join(crowds, "list_id").withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
        )
        meeting = ["list_id", "part", "group"]
        return (
            visitors.drop("groups")
            .groupBy(*meeting)
            .cogroup(parts.drop("groups").groupBy(*meeting))
            .applyInArrow(
                partial(_scan_part, self.lists, k, confidence), CANDIDATE_SCHEMA
            )
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Give (vec_id, embedding) for the rows with an id and a finite vector that is not zero."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_usable = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(is_usable)


def build_index(
    vectors: DataFrame,
    sample_values: int = 8 << 20,
    part_values: int = 2 << 20,
    block: int = 16,
) -> VectorIndex | None:
    """Index all `usable_vectors` that have the commonest length; None if there are none.

    The centroids are fitted on a sample of at most `sample_values` components. A part holds about
    `part_values` components, in blocks of `block` dimensions, however crowded its list is.
    """
    usable = filter_valid_vectors(vectors)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), "length").first()
    if commonest is None:
        return None
    dimensions, total = commonest
    usable = usable.where(F.size("embedding") == dimensions)

    sampled = bounded_sample(usable, max(1, sample_values // dimensions)).toArrow()
    sample = _to_matrix(sampled["embedding"]).astype(np.float64)
    lists = Lists.fit(
        sample, max(1, min(math.isqrt(total), len(sample) // SAMPLES_PER_LIST))
    )
    shared = BroadcastDataclass(vectors.sparkSession, lists)

    part_rows = max(1, part_values // dimensions)
    expected_rows = (lists.sampled + 1) * total / len(sample)
    part_counts = np.ceil(expected_rows / part_rows).astype(int).tolist()
    listed = usable.mapInArrow(
        partial(_assign_lists, shared), f"{usable.schema.toDDL()}, list_id int"
    )
    part = F.pmod(F.xxhash64("vec_id"), _lookup_by_list_id(part_counts)).cast("int")

    def pack(members: pa.Table) -> pa.Table:
        return _pack_part(shared.value, block, members)

    parts = (
        listed.withColumn("part", part)
        .groupBy("list_id", "part")
        .applyInArrow(
            pack,
            "list_id int, part int, ids array<long>, blocks array<binary>, originals binary",
        )
    )
    return VectorIndex(
        usable, dimensions, shared, settle(parts), part_counts, part_rows
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Give (query_id, rank, vec_id, score): the `k` nearest of `vectors` found for each query.

    Both inputs have vec_id and embedding; other columns are ignored. The score is the exact
    distance between the original vectors in double precision, and ties go to the smaller id. As
    many lists are probed as `recall` takes on this data.

    Rows with the query's own id are no candidates. Other repeated rows each are, while a repeated
    query id is answered once. A row takes no part if its id is null, or if its vector is null,
    zero, not finite throughout, or of another length than most.
    """
    index = build_index(vectors)
    if index is None:
        found = empty_table(vectors.sparkSession, f"{CANDIDATE_SCHEMA}, rank int")
    else:
        found = index.search(queries, k, index.probes_for(recall, k))
    return found.select("query_id", "rank", "vec_id", "score")


def _lookup_by_list_id(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<int>")[F.col("list_id")]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _assign_lists(
    lists: BroadcastDataclass[Lists], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        list_ids = nearest_centroids(
            _to_matrix(batch["embedding"]), lists.value.centroids
        )
        yield batch.append_column("list_id", pa.array(list_ids, pa.int32()))


def _pack_part(lists: Lists, block: int, members: pa.Table) -> pa.Table:
    originals = _to_matrix(members["embedding"])
    rotated = lists.rotated(originals, members["list_id"][0].as_py()).astype(np.float32)
    starts = range(0, rotated.shape[1], block)
    return pa.table(
        {
            "list_id": members["list_id"][:1],
            "part": members["part"][:1],
            "ids": [members["vec_id"].to_numpy()],
            "blocks": [
                [rotated[:, start : start + block].tobytes() for start in starts]
            ],
            "originals": [originals.tobytes()],
        }
    )


def _route_queries(
    lists: BroadcastDataclass[Lists],
    probes: int,
    wanted: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        orders = [
            lists.value.probe_order(q, probes, wanted)
            for q in _to_matrix(batch["embedding"])
        ]
        yield batch.append_column("lists", pa.array(orders).cast(pa.list_(pa.int32())))


def _scan_part(
    lists: BroadcastDataclass[Lists],
    k: int,
    confidence: float,
    visitors: pa.Table,
    part: pa.Table,
) -> pa.Table:
    if not len(visitors) or not len(part):
        return pa.table({})
    ids = part["ids"][0].values.to_numpy()
    blocks = [
        np.frombuffer(b, np.float32).reshape(len(ids), -1)
        for b in part["blocks"][0].as_py()
    ]
    packed = part["originals"][0].as_py()
    dimensions = len(lists.value.rotation)
    precision = f"f{len(packed) // (len(ids) * dimensions)}"
    originals = np.frombuffer(packed, precision).reshape(len(ids), dimensions)

    def scan(some: pa.RecordBatch) -> pa.Table:
        queries = _to_matrix(some["embedding"])
        query_ids = some["query_id"].to_numpy()
        rotated = lists.value.rotated(queries, part["list_id"][0].as_py())
        query, candidate = prune_candidate_pairs(
            rotated, some["bound"].to_numpy(), blocks, confidence
        )
        is_other = query_ids[query] != ids[candidate]
        query = query[is_other]
        candidate = candidate[is_other]
        scores = distances(queries[query], originals[candidate])
        best = top_k_per_query(query, scores, ids[candidate], k)
        return pa.table(
            {
                "query_id": query_ids[query[best]],
                "vec_id": ids[candidate[best]],
                "score": scores[best],
                "probe": some["probe"].take(query[best]),
            }
        )

    return pa.concat_tables(
        map(scan, visitors.to_batches(max(1, MATRIX_CELLS // originals.size)))
    )
