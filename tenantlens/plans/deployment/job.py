"""End-to-end install or upgrade job for all target workspaces."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.reshape import sum_by_key
from tenantlens.plans.deployment.connections import (
    CONNECTION_NAMES,
    DRY_RUN_ADDRESSES,
    RESOLVED_CONNECTIONS_PATH,
    ServiceAddress,
    plan_connections,
    store_connections,
)
from tenantlens.plans.deployment.items import (
    DEPLOYED_ITEMS_PATH,
    IDENTIFIER_MAP_PATH,
    store_items,
)
from tenantlens.plans.deployment.landing import (
    TYPED_MANIFESTS_PATH,
    TYPED_PAGES_PATH,
    read_landed_deploy_ids,
    store_listing_pages,
    store_manifests,
)
from tenantlens.plans.deployment.models import (
    MODEL_REBINDS_PATH,
    filter_models_by_name,
    store_rebinds,
    store_refreshes,
)
from tenantlens.plans.deployment.outbox import (
    ITEM_STATES_PATH,
    store_outbox,
    store_unsent_connections,
)
from tenantlens.plans.deployment.tables import (
    create_defined_tables,
    store_region_lookup,
    find_unlisted_definitions,
)
from tenantlens.session import run_concurrently
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.listings import explode_page_entries
from tenantlens.sources.manifests import table_definitions
from tenantlens.sources.tables import Source, read_source

logger = logging.getLogger(__name__)

MISSING_TABLES_PATH = "deployment/missing_tables"
SUMMARY_PATH = "deployment/summary"

Stages = dict[str, list[Callable[[], None]]]


@dataclass(frozen=True)
class Deployment:
    """Plans and writes all requests required by the manifests in `source`.

    Handles both installs and upgrades: items missing from the listings are created and the rest
    are updated. Each stage reads only the stored output of earlier stages and the latest responses.
    `addresses` has an entry for each of the two `connection_names`, which map by position to the
    manifest's connections. `models` selects the models to rebind and refresh (default: all).
    """

    lake: Lakehouse
    source: Source
    addresses: Mapping[str, ServiceAddress]
    connection_names: Sequence[str] = tuple(CONNECTION_NAMES)
    models: Collection[str] | None = None

    def __post_init__(self) -> None:
        names = self.connection_names
        if len(set(names)) != len(CONNECTION_NAMES) or set(names) != set(
            self.addresses
        ):
            raise ValueError(
                f"Give an address for each of two connections: {list(names)}"
            )

    def run(self) -> DataFrame:
        """Run all stages, or resume an interrupted run, and return the summary."""
        stages = self._request_stages()
        stages["follow-up"] += [self.define_tables, self.publish_regions]
        self._run_stages("deployment", stages | {"summary": [self.summarize]})
        return self.lake.read_parquet(SUMMARY_PATH)

    def update_outbox(self) -> DataFrame:
        """Regenerate only the requests, using the responses so far, and return each item's state."""
        self._run_stages("outbox", self._request_stages())
        return self.lake.read_parquet(ITEM_STATES_PATH)

    def create_tables(self) -> list[str]:
        """After a run, create the defined tables missing from this lakehouse; return their names."""
        return create_defined_tables(self.lake, table_definitions(self._manifests()))

    def land_manifests(self) -> None:
        store_manifests(self.lake, self._source("manifests"))

    def land_listings(self) -> None:
        store_listing_pages(self.lake, self._source("listing_pages"))

    def resolve_connections(self) -> None:
        connection_plan = plan_connections(
            read_landed_deploy_ids(self.lake),
            self._entries(),
            self._calls(),
            self.connection_names,
        )
        store_connections(self.lake, connection_plan, self.addresses)

    def deploy_items(self) -> None:
        connections = self.lake.read_parquet(RESOLVED_CONNECTIONS_PATH)
        store_items(
            self.lake, self._manifests(), connections, self._entries(), self._calls()
        )

    def release_items(self) -> None:
        items, id_pairs = map(
            self.lake.read_parquet, (DEPLOYED_ITEMS_PATH, IDENTIFIER_MAP_PATH)
        )
        store_outbox(self.lake, self._manifests(), items, id_pairs, self._calls())

    def release_connections(self) -> None:
        connections = self.lake.read_parquet(RESOLVED_CONNECTIONS_PATH)
        store_unsent_connections(self.lake, connections, self._calls(), self.addresses)

    def rebind_models(self) -> None:
        store_rebinds(
            self.lake, self._model_manifests(), self._entries(), self._calls()
        )

    def define_tables(self) -> None:
        missing_tables = find_unlisted_definitions(self._manifests(), self._entries())
        self.lake.write_parquet(MISSING_TABLES_PATH, missing_tables)

    def request_refreshes(self) -> None:
        store_refreshes(
            self.lake, self._model_manifests(), self._entries(), self._calls()
        )

    def publish_regions(self) -> None:
        store_region_lookup(self.lake, self._source("region_catalog"))

    def summarize(self) -> None:
        """Aggregate the stored stage outputs into counts of required actions per deployment."""
        read_parquet = self.lake.read_parquet
        create_flag = (F.col("action") == "create").cast("int")
        missing_tables = (
            read_parquet(MISSING_TABLES_PATH)
            .select("deploy_id", "table_name")
            .distinct()
        )
        counts = sum_by_key(
            "deploy_id",
            (self._manifests(), {"readable": F.lit(1)}),
            (
                read_parquet(RESOLVED_CONNECTIONS_PATH),
                {"connections_to_create": create_flag},
            ),
            (
                read_parquet(DEPLOYED_ITEMS_PATH),
                {"items_to_create": create_flag, "items_to_update": 1 - create_flag},
            ),
            (
                read_parquet(MODEL_REBINDS_PATH).where("listed"),
                {"models_to_rebind": F.lit(1)},
            ),
            (missing_tables, {"tables_to_create": F.lit(1)}),
        )
        outcome = (
            F.when(F.col("readable") == 0, "rejected")
            .when(F.col("items_to_update") > 0, "upgrade")
            .otherwise("install")
        )
        count_columns = counts.drop("deploy_id", "readable").columns
        summary = counts.select("deploy_id", outcome.alias("outcome"), *count_columns)
        self.lake.write_parquet(SUMMARY_PATH, summary)

    def _request_stages(self) -> Stages:
        return {
            "landing": [self.land_manifests, self.land_listings],
            "connections": [self.resolve_connections],
            "items": [self.deploy_items, self.release_connections],
            "follow-up": [
                self.release_items,
                self.rebind_models,
                self.request_refreshes,
            ],
        }

    def _run_stages(self, job_name: str, stages: Stages) -> None:
        journal = self.lake.journal(job_name)
        remaining = journal.last().get("remaining") or list(stages)
        while remaining:
            stage = remaining.pop(0)
            run_concurrently(self.lake.spark, *stages[stage])
            journal.record(remaining=remaining)
            logger.info("%s: finished the stage '%s'", job_name, stage)

    def _source(self, table: str) -> DataFrame:
        return read_source(self.lake.spark, self.source, table)

    def _calls(self) -> DataFrame:
        return self._source("service_calls")

    def _manifests(self) -> DataFrame:
        return self.lake.read_parquet(TYPED_MANIFESTS_PATH)

    def _model_manifests(self) -> DataFrame:
        return filter_models_by_name(self._manifests(), self.models)

    def _entries(self) -> DataFrame:
        return explode_page_entries(self.lake.read_parquet(TYPED_PAGES_PATH))


def deploy_and_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all installs and upgrades, and return each deployment's outcome and action counts."""
    return Deployment(Lakehouse.temporary(spark), source_dir, DRY_RUN_ADDRESSES).run()


def deployment_outbox(
    spark: SparkSession,
    source_dir: str,
    connection_names: Sequence[str] = tuple(CONNECTION_NAMES),
    models: Collection[str] | None = None,
) -> DataFrame:
    """Return each item's outbox state before any response (run 1) and after all of them (run 2)."""
    lake = Lakehouse.temporary(spark)
    addresses = dict(zip(connection_names, DRY_RUN_ADDRESSES.values(), strict=True))
    tables = {
        name: read_source(spark, source_dir, name)
        for name in ("manifests", "listing_pages")
    }
    responses = read_source(spark, source_dir, "service_calls")

    def run_outbox(run_no: int, calls: DataFrame) -> DataFrame:
        source = tables | {"service_calls": calls}
        states = Deployment(
            lake, source, addresses, connection_names, models
        ).update_outbox()
        return states.select(F.lit(run_no).alias("run_no"), "*")

    initial_states = materialize(run_outbox(1, responses.limit(0)))
    return initial_states.union(run_outbox(2, responses))
