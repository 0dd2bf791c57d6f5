"""Determine which requests are ready to send.

An item must not be sent while its definition references a connection or an earlier item whose new
id the service has not yet returned. Rerunning the outbox as responses arrive unblocks these items.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array
from tenantlens.operators.literals import find_literals
from tenantlens.plans.deployment.connections import (
    ServiceAddress,
    build_connection_request,
)
from tenantlens.plans.deployment.identifiers import (
    own_map_pos,
    extract_source_identifiers,
)
from tenantlens.plans.deployment.items import (
    has_corrupt_payload,
    build_item_request,
    item_route,
)
from tenantlens.plans.deployment.requests import build_route
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.calls import filter_calls_by_kind
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_manifest_items,
    with_decoded_payload,
)

ITEM_STATES_PATH = "deployment/item_states"
ITEM_OUTBOX_PATH = "outbox/items"
CONNECTION_OUTBOX_PATH = "outbox/connections"


def find_unresolved_ids(manifests: DataFrame, id_pairs: DataFrame) -> DataFrame:
    """Return the items that reference earlier, still unmapped ids, listed in `waiting_for`."""
    join_keys = ["deploy_id", "old_id"]
    is_dependency = F.col("kind") != "workspace"
    source_ids = (
        extract_source_identifiers(manifests).where(is_dependency).groupBy(join_keys)
    )
    resolved = (
        id_pairs.where(is_dependency)
        .groupBy(join_keys)
        .agg(F.min("map_pos").alias("resolved_at"))
    )
    pending = (
        source_ids.agg(F.min("map_pos").alias("named_at"))
        .join(resolved, join_keys, "left")
        .where(~F.col("named_at").eqNullSafe(F.col("resolved_at")))
    )
    texts = with_decoded_payload(explode_manifest_items(manifests)).select(
        *ITEM_KEY, "text"
    )
    is_unresolved = F.col("resolved_at").isNull() | (
        F.col("resolved_at") >= own_map_pos()
    )
    return (
        find_literals(texts, pending, "deploy_id", "text", "old_id")
        .where((F.col("named_at") < own_map_pos()) & is_unresolved)
        .groupBy(ITEM_KEY)
        .agg(F.sort_array(F.collect_list("old_id")).alias("waiting_for"))
    )


def store_outbox(
    lake: Lakehouse,
    manifests: DataFrame,
    items: DataFrame,
    id_pairs: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Store the `state` of each deployed item, and write the ready, unsent items to the outbox.

    The state is 'invalid' if the definition cannot be decoded, 'no_route' if the item to update was
    listed without an id, 'waiting' if it depends on unresolved ids, and 'ready' otherwise.
    """
    sent = (
        filter_calls_by_kind(calls, "item")
        .select(*ITEM_KEY, F.lit(True).alias("sent"))
        .distinct()
    )
    state = (
        F.when(has_corrupt_payload(), "invalid")
        .when(item_route().isNull(), "no_route")
        .when(F.col("waiting_for").isNotNull(), "waiting")
        .otherwise("ready")
    )
    states = (
        items.join(find_unresolved_ids(manifests, id_pairs), ITEM_KEY, "left")
        .join(sent, ITEM_KEY, "left")
        .select(
            *ITEM_KEY,
            item_route().alias("route"),
            coalesce_array("waiting_for").alias("waiting_for"),
            state.alias("state"),
            F.col("sent").isNotNull().alias("sent"),
            F.when(state == "ready", F.to_json(build_item_request())).alias("request"),
        )
    )
    stored = lake.write_parquet(ITEM_STATES_PATH, states)
    ready_to_send = stored.where((F.col("state") == "ready") & ~F.col("sent"))
    body = F.parse_json("request").alias("body")
    lake.write_json(ITEM_OUTBOX_PATH, ready_to_send.select(*ITEM_KEY, "route", body))
    return stored


def store_unsent_connections(
    lake: Lakehouse,
    connections: DataFrame,
    calls: DataFrame,
    addresses: Mapping[str, ServiceAddress],
) -> None:
    """Write create requests for the missing connections that have not been requested yet."""
    sent = filter_calls_by_kind(calls, "connection").withColumnRenamed(
        "target_name", "connection_name"
    )
    missing = connections.where(F.col("action") == "create")
    unsent = missing.join(sent, ["deploy_id", "connection_name"], "left_anti")
    request = {
        "route": build_route("create connection"),
        "body": build_connection_request(addresses),
    }
    lake.write_json(
        CONNECTION_OUTBOX_PATH,
        unsent.withColumns(request).select("deploy_id", *request),
    )
