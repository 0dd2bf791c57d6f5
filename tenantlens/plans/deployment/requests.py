"""Build deployment requests. Jobs never call the service; they only write the requests to send."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.sinks.lakehouse import Lakehouse

# API route template for each action.
ROUTES = {
    "create connection": "connections",
    "create item": "workspaces/{workspace_id}/items/",
    "update item": "workspaces/{workspace_id}/items/{new_id}/updateDefinition",
    "rebind model": "datasets/{model_id}/Default.UpdateDatasources",
    "refresh model": "datasets/{model_id}/refreshes",
}


def json_record(**fields: Column | str | bool) -> Column:
    """Build a struct from columns and literals, preserving field order."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def build_route(action: str) -> Column:
    """Fill in the action's route template from the row's columns; null if any is null or empty."""
    segments = [
        (
            F.nullif(segment.strip("{}"), F.lit(""))
            if segment.startswith("{")
            else F.lit(segment)
        )
        for segment in re.split(r"({\w+})", ROUTES[action])
    ]
    return F.concat(*segments)


def write_requests(
    lake: Lakehouse,
    kind: str,
    df: DataFrame,
    route: Column,
    body: Column,
    *extra_columns: str,
) -> None:
    """Overwrite `requests/<kind>` with one JSON line per row: the `body` to post to `route`.

    Item requests are compressed because they are large and are sent from the outbox instead.
    """
    requests = df.select(
        "deploy_id", *extra_columns, route.alias("route"), body.alias("body")
    )
    lake.write_json(f"requests/{kind}", requests, compress=kind == "items")
