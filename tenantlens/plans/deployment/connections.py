"""Find or create the service connections that each deployment requires."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.picks import first_per_key
from tenantlens.plans.deployment.requests import (
    json_record,
    build_route,
    write_requests,
)
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.calls import CALL_ORDER, filter_calls_by_kind
from tenantlens.sources.listings import get_first_entries, read_entries
from tenantlens.sources.manifests import CONNECTION_FIELDS
from tenantlens.sources.tables import read_source

RESOLVED_CONNECTIONS_PATH = "deployment/connections"
CONNECTION_NAMES = list(CONNECTION_FIELDS)


class ServiceAddress(NamedTuple):
    """A connection's base URL and access token audience."""

    base_url: str
    audience: str


# Placeholders for dry runs; the reserved .invalid domain never resolves.
DRY_RUN_ADDRESSES = dict.fromkeys(
    CONNECTION_NAMES,
    ServiceAddress("https://service.invalid/admin", "https://service.invalid"),
)


def plan_connections(
    deployments: DataFrame,
    entries: DataFrame,
    calls: DataFrame,
    names: Sequence[str] = tuple(CONNECTION_NAMES),
) -> DataFrame:
    """Choose 'reuse' or 'create' for each deployment and connection name.

    The first listed connection with a matching name is reused. A created connection takes the
    first id returned by the service, if any.
    """
    join_keys = ["deploy_id", "connection_name"]
    exploded_names = F.posexplode(F.lit(list(names))).alias(
        "connection_pos", "connection_name"
    )
    required = deployments.select("deploy_id", exploded_names)
    matches = entries.where(F.col("display_name").isin(*names))
    existing = get_first_entries(
        matches.withColumnRenamed("display_name", "connection_name"),
        "connections",
        join_keys,
        "entry_id",
    )
    responses = filter_calls_by_kind(calls, "connection").withColumnRenamed(
        "target_name", "connection_name"
    )
    created = first_per_key(
        responses.where(F.col("result_id").isNotNull()),
        join_keys,
        CALL_ORDER,
        ["result_id"],
    )
    connection_id = F.when(F.col("listed"), F.col("entry_id")).otherwise(
        F.col("result_id")
    )
    return (
        required.join(existing, join_keys, "left")
        .join(created, join_keys, "left")
        .select(
            *join_keys,
            "connection_pos",
            F.when(F.col("listed"), "reuse").otherwise("create").alias("action"),
            connection_id.alias("connection_id"),
        )
    )


def build_connection_request(addresses: Mapping[str, ServiceAddress]) -> Column:
    """Build the request body for an anonymous connection; credentials are entered afterwards."""

    def build_param(name: str, values: list[str]) -> Column:
        lookup = F.map_from_arrays(F.lit(list(addresses)), F.lit(values))
        return json_record(
            dataType="Text", name=name, value=lookup[F.col("connection_name")]
        )

    base_urls = [address.base_url for address in addresses.values()]
    audiences = [address.audience for address in addresses.values()]
    # Field names and constants are defined by the service's request schema.
    return json_record(
        connectivityType="ShareableCloud",
        displayName=F.col("connection_name"),
        connectionDetails=json_record(
            type="WebForPipeline",
            creationMethod="WebForPipeline.Contents",
            parameters=F.array(
                build_param("baseUrl", base_urls), build_param("audience", audiences)
            ),
        ),
        privacyLevel="Organizational",
        credentialDetails=json_record(
            singleSignOnType="None",
            connectionEncryption="NotEncrypted",
            skipTestConnection=False,
            credentials=json_record(credentialType="Anonymous"),
        ),
    )


def store_connections(
    lake: Lakehouse, connections: DataFrame, addresses: Mapping[str, ServiceAddress]
) -> DataFrame:
    """Store the planned connections, and write a request for each one to create."""
    stored = lake.write_parquet(RESOLVED_CONNECTIONS_PATH, connections)
    to_create = stored.where(F.col("action") == "create")
    body = build_connection_request(addresses)
    write_requests(
        lake, "connections", to_create, build_route("create connection"), body
    )
    return stored


def resolve_connections(
    spark: SparkSession,
    source_dir: str,
    addresses: Mapping[str, ServiceAddress] = DRY_RUN_ADDRESSES,
) -> DataFrame:
    """Resolve both connections for every deployment, even if its manifest is unreadable."""
    connections = plan_connections(
        read_source(spark, source_dir, "manifests"),
        read_entries(spark, source_dir),
        read_source(spark, source_dir, "service_calls"),
    )
    stored = store_connections(Lakehouse.temporary(spark), connections, addresses)
    return stored.drop("connection_pos")
