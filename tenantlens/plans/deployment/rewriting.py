"""Rewrite the source identifiers in item definitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array
from tenantlens.functions.payloads import encode_payload
from tenantlens.functions.text import replace_in_order
from tenantlens.operators.literals import (
    extract_candidate_substrings,
    build_literal_patterns,
)
from tenantlens.operators.picks import first_per_key, last_per_key
from tenantlens.plans.deployment.identifiers import (
    collect_ordered_pairs,
    own_map_pos,
    read_identifier_pairs,
)
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_manifest_items,
    read_manifests,
    with_first_payload,
    with_decoded_payload,
)

# Matches a GUID with no adjacent letter, digit, underscore or hyphen.
GUID_PATTERN = r"(?<![\w-])\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}(?![\w-])"


def rewrite_in_order(texts: DataFrame, id_pairs: DataFrame) -> DataFrame:
    """Rewrite each item's `text` by sequentially applying the id pairs that precede it in the map.

    Replacements are literal, match inside words, and chain: a -> b then b -> c turns a into c.

    A join selects the pairs that can match, and only those are applied. One replacement can create
    a match for another pair, so every intermediate version of a changed text is searched until no
    new pairs are found. The search uses only the texts; the other columns are joined to the result
    once. Each manifest is read by a single task, so its items are repartitioned first.
    """
    empty_pairs = F.array().cast(
        "array<struct<map_pos int, old_id string, new_id string>>"
    )
    patterns = build_literal_patterns(id_pairs, "deploy_id", "old_id")
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    pending = texts.select(*ITEM_KEY, "text").dropna().join(patterns, "deploy_id")
    pending = pending.repartition(num_partitions, *ITEM_KEY).withColumn(
        "known", empty_pairs
    )
    first_pass = _store_with_added_pairs(
        pending.join(_find_additional_pairs(pending, id_pairs), ITEM_KEY, "left")
    )
    matches = pending = first_pass.where(F.size("known") > 0)
    while not (
        new_pairs := materialize(_find_additional_pairs(pending, id_pairs))
    ).isEmpty():
        pending = _store_with_added_pairs(pending.join(new_pairs, ITEM_KEY))
        matches = matches.unionByName(pending)
    final_pairs = last_per_key(matches, ITEM_KEY, [F.size("known")], ["known"])
    joined = texts.repartition(num_partitions, *ITEM_KEY).join(
        final_pairs, ITEM_KEY, "left"
    )
    return joined.withColumn(
        "text", replace_in_order("text", coalesce_array("known"))
    ).drop("known")


def _store_with_added_pairs(texts: DataFrame) -> DataFrame:
    """Merge the `added` pairs into `known`, in map order, and materialize the result."""
    merged_pairs = F.sort_array(F.concat("known", coalesce_array("added")))
    return materialize(texts.withColumn("known", merged_pairs).drop("added"))


def _find_additional_pairs(texts: DataFrame, id_pairs: DataFrame) -> DataFrame:
    """Collect as `added` the preceding pairs not yet in `known` that match any version of the text.

    Items with no such pairs are omitted.
    """
    new_candidates = F.array_except(_candidate_ids_across_stages(), "known.old_id")
    return (
        texts.select(*ITEM_KEY, F.explode(new_candidates).alias("old_id"))
        .join(id_pairs, ["deploy_id", "old_id"])
        .where(F.col("map_pos") < own_map_pos())
        .groupBy(*ITEM_KEY)
        .agg(collect_ordered_pairs().alias("added"))
    )


def _candidate_ids_across_stages() -> Column:
    """Collect candidate old ids from `text`, before and after each `known` replacement."""

    def collect_candidates(acc: Column) -> Column:
        return F.array_union(acc["windows"], extract_candidate_substrings(acc["text"]))

    def apply_pair(acc: Column, pair: Column) -> Column:
        replaced = F.replace(acc["text"], pair["old_id"], pair["new_id"])
        return F.struct(
            replaced.alias("text"), collect_candidates(acc).alias("windows")
        )

    initial = F.struct("text", F.array().cast("array<string>").alias("windows"))
    return F.aggregate("known", initial, apply_pair, collect_candidates)


def rewrite_tokens(texts: DataFrame, id_pairs: DataFrame) -> DataFrame:
    """Replace each whole GUID in an item's `text` using its first preceding pair, without chaining.

    The text is split on GUIDs, which are joined to the id map, so the cost is linear in text length.
    """
    first_pairs = first_per_key(
        id_pairs, ["deploy_id", "old_id"], ["map_pos"], ["map_pos", "new_id"]
    )
    tokenized = F.arrays_zip(
        F.split("text", GUID_PATTERN, -1).alias("lead_in"),
        F.regexp_extract_all("text", F.lit(GUID_PATTERN), 0).alias("old_id"),
    )
    segments = texts.select(
        *ITEM_KEY, F.posexplode(tokenized).alias("piece_pos", "piece")
    ).select(*ITEM_KEY, "piece_pos", "piece.*")
    new_id = F.when(F.col("map_pos") < own_map_pos(), F.col("new_id"))
    rewritten = F.concat_ws("", "lead_in", F.coalesce(new_id, "old_id"))
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("piece_pos", rewritten.alias("text")))
    )
    return (
        segments.join(first_pairs, ["deploy_id", "old_id"], "left")
        .groupBy(*ITEM_KEY)
        .agg(
            F.array_join(sorted_segments["text"], "").alias("text"),
            F.count("old_id").cast("int").alias("tokens"),
            F.count(new_id).cast("int").alias("replaced"),
        )
    )


def rewrite_identifiers_bulk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite whole GUIDs in each decodable first payload, and count those found and replaced."""
    manifests = materialize(read_manifests(spark, source_dir))
    texts = with_decoded_payload(explode_manifest_items(manifests)).where(
        F.col("text").isNotNull()
    )
    rewritten = rewrite_tokens(
        texts, read_identifier_pairs(spark, source_dir, manifests)
    )
    payload = encode_payload(F.col("text")).alias("payload")
    return rewritten.select(*ITEM_KEY, payload, "tokens", "replaced")


def retarget_item_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the source workspace id with the target's, in each definition's first part only."""
    manifests = read_manifests(spark, source_dir)
    items = with_decoded_payload(
        explode_manifest_items(manifests, "old_workspace", "workspace_id")
    )
    retargeted = F.replace(
        "text", F.coalesce("old_workspace", F.lit("")), "workspace_id"
    )
    return items.select(
        *ITEM_KEY,
        with_first_payload(F.col("definition"), encode_payload(retargeted)).alias(
            "definition"
        ),
        (~retargeted.eqNullSafe(F.col("text"))).alias("changed"),
    )
