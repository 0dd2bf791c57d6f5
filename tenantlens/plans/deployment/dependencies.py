"""Find dependencies between manifest items and derive their deployment order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.payloads import decode_payload
from tenantlens.functions.text import count_occurrences, has_text
from tenantlens.operators.documents import with_column_once
from tenantlens.operators.levels import levels
from tenantlens.operators.literals import find_literals
from tenantlens.operators.picks import first_per_key
from tenantlens.plans.deployment.identifiers import (
    own_map_pos,
    read_identifier_pairs,
    extract_source_identifiers,
)
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_definition_parts,
    explode_manifest_items,
    read_manifests,
    with_decoded_payload,
)


def read_item_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each item's `org_id` and decoded `text`, materialized to parse and decode only once."""
    items = with_decoded_payload(
        explode_manifest_items(read_manifests(spark, source_dir))
    )
    return materialize(items.select(*ITEM_KEY, "org_id", "text"))


def find_item_references(items: DataFrame) -> DataFrame:
    """Return one row per item and `old_id` referenced in its text.

    `target_pos` is the position of the first item with that id.
    """
    targets = (
        items.where(has_text("org_id"))
        .groupBy("deploy_id", F.col("org_id").alias("old_id"))
        .agg(F.min("item_pos").alias("target_pos"))
    )
    texts = items.where(F.col("text").isNotNull()).select(*ITEM_KEY, "text")
    return find_literals(texts, targets, "deploy_id", "text", "old_id")


def forward_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ids left stale after deployment because an item references itself or a later item."""
    items = read_item_texts(spark, source_dir)
    stale_refs = find_item_references(items).where(
        F.col("target_pos") >= F.col("item_pos")
    )
    kind = F.when(F.col("target_pos") == F.col("item_pos"), "self").otherwise("forward")
    return stale_refs.join(items, ITEM_KEY).select(
        *ITEM_KEY,
        "old_id",
        "target_pos",
        kind.alias("kind"),
        count_occurrences("text", "old_id").alias("occurrences"),
    )


def deploy_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topologically sort each manifest's items into waves so that dependencies deploy first.

    Items in or downstream of a dependency cycle have no wave. Only item positions are collected
    per manifest, so the result is smaller than the original manifest row.
    """
    items = read_item_texts(spark, source_dir)
    dependency_pos = F.nullif("target_pos", "item_pos")
    dependencies = (
        find_item_references(items)
        .unionByName(items.select(*ITEM_KEY), allowMissingColumns=True)
        .repartition("deploy_id")
        .groupBy(*ITEM_KEY)
        .agg(F.collect_list(dependency_pos).alias("needs"))
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("item_pos", "needs")))
    graphs = dependencies.groupBy("deploy_id").agg(sorted_items["needs"].alias("needs"))
    exploded_items = F.posexplode(F.arrays_zip("needs", "wave")).alias(
        "item_pos", "item"
    )
    return (
        graphs.withColumn("wave", levels(F.col("needs")))
        .select("deploy_id", exploded_items)
        .select(
            *ITEM_KEY, F.array_size("item.needs").alias("dependencies"), "item.wave"
        )
    )


def stale_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source ids that a definition references but the deployment cannot replace.

    Affected items keep using the source workspace. `cause` is 'no_new_id' if the id has no mapping
    (e.g. after a failed create), 'later_part' if it appears after the first part and so is never
    rewritten, or 'deployed_later' if it belongs to a later item or to the item itself.
    """
    manifests = materialize(read_manifests(spark, source_dir))
    keys = ["deploy_id", "old_id"]
    old_ids = first_per_key(
        extract_source_identifiers(manifests), keys, ["map_pos"], ["kind"]
    )
    pairs = read_identifier_pairs(spark, source_dir, manifests)
    first_pairs = first_per_key(pairs, keys, ["map_pos"], ["map_pos", "new_id"])

    parts = explode_definition_parts(explode_manifest_items(manifests))
    texts = with_column_once(parts, "text", decode_payload("payload")).drop("payload")
    cause = (
        F.when(F.col("new_id").isNull(), "no_new_id")
        .when(F.col("part_pos") > 0, "later_part")
        .when(F.col("map_pos") >= own_map_pos(), "deployed_later")
    )
    return (
        find_literals(texts, old_ids, "deploy_id", "text", "old_id")
        .join(first_pairs, keys, "left")
        .select(*ITEM_KEY, "part_pos", "old_id", "kind", "new_id", cause.alias("cause"))
        .where(
            F.col("cause").isNotNull() & ~F.col("old_id").eqNullSafe(F.col("new_id"))
        )
    )
