"""Rebind deployed semantic models to the new lakehouse and request their initial refresh."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.picks import first_per_key
from tenantlens.plans.deployment.replies import rebind_outcomes
from tenantlens.plans.deployment.requests import (
    json_record,
    build_route,
    write_requests,
)
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.calls import CALL_ORDER, filter_calls_by_kind
from tenantlens.sources.listings import get_first_entries, read_entries
from tenantlens.sources.manifests import read_manifests
from tenantlens.sources.tables import read_source

MODEL_REBINDS_PATH = "deployment/rebinds"
MODEL_REFRESHES_PATH = "deployment/refreshes"
MODEL_KEY = ["deploy_id", "model_name"]
MODEL_TYPE = "SemanticModel"
MAIN_LAKEHOUSE = "Main_Lakehouse"


def filter_models_by_name(
    manifests: DataFrame, names: Collection[str] | None
) -> DataFrame:
    """Filter each manifest's items by display name; keep all items if `names` is None."""
    if names is None:
        return manifests
    selected_items = F.filter(
        "items", lambda item: item["displayName"].isin(list(names))
    )
    return manifests.withColumn("items", selected_items)


def resolve_deployed_models(manifests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each manifest's named models, with `listed` and `model_id` if found post-deployment."""
    models = F.filter("items", lambda item: item["type"] == MODEL_TYPE)
    names = F.explode(F.array_distinct(F.array_compact(models["displayName"]))).alias(
        "model_name"
    )
    listed_models = entries.where(F.col("item_type") == MODEL_TYPE).withColumnsRenamed(
        {"display_name": "model_name", "entry_id": "model_id"}
    )
    model_ids = get_first_entries(listed_models, "items_after", MODEL_KEY, "model_id")
    old_endpoint = F.col("sqlEndPointProperties").alias("old_endpoint")
    return manifests.select("deploy_id", old_endpoint, names).join(
        model_ids, MODEL_KEY, "left"
    )


def store_rebinds(
    lake: Lakehouse, manifests: DataFrame, entries: DataFrame, calls: DataFrame
) -> DataFrame:
    """Write a rebind request for each model with an id and both endpoints; quarantine the rest."""
    main_lakehouses = entries.where(F.col("display_name") == MAIN_LAKEHOUSE)
    endpoints = get_first_entries(
        main_lakehouses, "lakehouses", ["deploy_id"], "endpoint"
    )
    outcomes = rebind_outcomes(calls).withColumnRenamed("target_name", "model_name")
    models = (
        resolve_deployed_models(manifests, entries)
        .join(outcomes, MODEL_KEY, "left")
        .join(endpoints.drop("listed"), "deploy_id", "left")
        .select(
            *MODEL_KEY,
            "listed",
            "model_id",
            _update_details(F.col("old_endpoint"), F.col("endpoint")).alias(
                "update_details"
            ),
            F.col("succeeded").eqNullSafe(True).alias("rebound"),
        )
    )
    stored = lake.write_parquet(MODEL_REBINDS_PATH, models)

    reject_reason = F.when(F.col("model_id").isNull(), "no model id").when(
        F.col("update_details").isNull(), "incomplete endpoint"
    )
    route = build_route("rebind model")
    body = json_record(updateDetails=F.col("update_details"))
    write_requests(
        lake, "rebinds", stored.where(reject_reason.isNull()), route, body, "model_name"
    )
    rejected = stored.select(*MODEL_KEY, reject_reason.alias("reason")).dropna(
        subset="reason"
    )
    lake.set_aside("models", rejected)
    return stored


def store_refreshes(
    lake: Lakehouse, manifests: DataFrame, entries: DataFrame, calls: DataFrame
) -> DataFrame:
    """Write a refresh request for each model with an id, and record the first response."""
    # Refresh options; the service expects the retry count as a string.
    body = json_record(notifyOption="NoNotification", retryCount="3")
    has_id = F.col("model_id").isNotNull()
    responses = filter_calls_by_kind(calls, "refresh").withColumnRenamed(
        "target_name", "model_name"
    )
    first_responses = first_per_key(
        responses, MODEL_KEY, CALL_ORDER, ["call_id", "status_code"]
    )
    models = (
        resolve_deployed_models(manifests, entries)
        .join(first_responses, MODEL_KEY, "left")
        .select(
            *MODEL_KEY,
            "model_id",
            F.when(has_id, F.to_json(body)).alias("request"),
            F.col("call_id").isNotNull().alias("called"),
            "status_code",
        )
    )
    stored = lake.write_parquet(MODEL_REFRESHES_PATH, models)
    route = build_route("refresh model")
    write_requests(lake, "refreshes", stored.where(has_id), route, body, "model_name")
    return stored


def _update_details(old_endpoint: Column, new_endpoint: Column) -> Column:
    """Build the payload that replaces one SQL endpoint with another; null if either is incomplete."""

    def build_details(endpoint: Column) -> Column:
        return json_record(server=endpoint["connectionString"], database=endpoint["id"])

    def is_complete(endpoint: Column) -> Column:
        return endpoint["connectionString"].isNotNull() & endpoint["id"].isNotNull()

    selector = json_record(
        datasourceType="Sql", connectionDetails=build_details(old_endpoint)
    )
    update = json_record(
        datasourceSelector=selector, connectionDetails=build_details(new_endpoint)
    )
    return F.when(
        is_complete(old_endpoint) & is_complete(new_endpoint), F.array(update)
    )


def rebind_semantic_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each model's endpoint update and whether it succeeded within three attempts."""
    return store_rebinds(
        Lakehouse.temporary(spark),
        read_manifests(spark, source_dir),
        read_entries(spark, source_dir),
        read_source(spark, source_dir, "service_calls"),
    ).drop("listed")


def request_model_refreshes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each model's refresh request (its last deployment step) and the service's response."""
    return store_refreshes(
        Lakehouse.temporary(spark),
        read_manifests(spark, source_dir),
        read_entries(spark, source_dir),
        read_source(spark, source_dir, "service_calls"),
    )
