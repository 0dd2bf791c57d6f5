"""Explicit schemas for all inputs. Schemas are never inferred, so missing fields read as null."""

_EXTRACT_HEADER_FIELDS = "record_id bigint, tenant_id bigint, extracted_at timestamp"

TABLE_SCHEMAS = {
    "manifests": """
        deploy_id bigint, tenant_id bigint, workspace_id string, started_at timestamp,
        body string""",
    "listing_pages": """
        page_id bigint, deploy_id bigint, listing string, request_token string,
        fetched_at timestamp, body string""",
    "service_calls": """
        call_id bigint, deploy_id bigint, called_at timestamp, call_kind string,
        target_name string, item_pos int, operation_id bigint, status_code int, status string,
        result_id string""",
    "region_catalog": """
        region_name string, continent string, latitude double, longitude double, place string""",
    "activity_log": """
        activity_id bigint, tenant_id bigint, created_at timestamp, published_at timestamp,
        operation string, user_id string, workspace_id string, artifact_id string,
        succeeded boolean, details string""",
    "workspace_extracts": f"""
        {_EXTRACT_HEADER_FIELDS}, workspace_id string, display_name string, workspace_type string,
        state string, capacity_id string, description string""",
    "capacity_extracts": f"""
        {_EXTRACT_HEADER_FIELDS}, capacity_id string, display_name string, sku string, state string,
        region_name string, admins array<string>""",
    "workspace_scans": f"""
        {_EXTRACT_HEADER_FIELDS}, workspace_id string,
        members array<struct<user_id string, user_type string, access_right string>>,
        artifacts array<struct<
            artifact_id string, artifact_type string, display_name string, owner_id string,
            modified_at timestamp, upstream_ids array<string>,
            datasources array<struct<source_type string, server string, database_name string>>
        >>""",
    "refreshable_extracts": f"""
        {_EXTRACT_HEADER_FIELDS}, artifact_id string, workspace_id string, capacity_id string,
        last_refresh struct<
            started_at timestamp, ended_at timestamp, status string, refresh_type string,
            error_code string
        >""",
    "extract_pages": """
        page_id bigint, tenant_id bigint, extracted_at timestamp, extract_name string,
        body string""",
}

# Schemas of the JSON documents embedded in those tables. Field names match the service API.

_SQL_ENDPOINT = "struct<connectionString string, id string>"

MANIFEST_ITEM = """struct<
    org_id string, displayName string, type string,
    definition struct<parts array<struct<payload string>>>
>"""

MANIFEST_HEADER = f"""
    old_workspace string,
    connections struct<
        conn_pbi_service_api_admin_old string, conn_fabric_service_api_admin_old string
    >,
    sqlEndPointProperties {_SQL_ENDPOINT},
    table_definitions array<struct<`table` string, create_sql string>>"""

MANIFEST = f"struct<{MANIFEST_HEADER}, items array<{MANIFEST_ITEM}>>"

LISTING_PAGE = f"""struct<
    value array<struct<
        id string, displayName string, type string, name string,
        properties struct<sqlEndpointProperties {_SQL_ENDPOINT}>
    >>,
    continuationToken string
>"""

EXTRACT_ENTRIES = {
    "tenant_settings": """struct<
        settingName string, area string, enabled boolean, delegated boolean,
        securityGroups array<string>
    >""",
    "delegated_settings": """struct<
        capacityId string, overrides array<struct<settingName string, enabled boolean>>
    >""",
    "git_connections": """struct<
        workspaceId string, syncedAt string,
        remote struct<provider string, repository string, branch string, folder string>
    >""",
}

ACTIVITY_DETAILS = (
    "struct<client string, durationMs bigint, export struct<rowCount bigint>>"
)
