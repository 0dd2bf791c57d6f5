SELECT
    workspace_id,
    tenant_id,
    display_name,
    workspace_type,
    state,
    capacity_id,
    description,
    first_extracted_at AT TIME ZONE 'UTC' AS first_seen_at,
    extracted_at AT TIME ZONE 'UTC' AS last_seen_at,
    extracted_at = listed_at AS is_listed
FROM latest_workspaces
JOIN (
    SELECT workspace_id, min(extracted_at) AS first_extracted_at
    FROM workspace_extracts
    GROUP BY ALL
) USING (workspace_id)
JOIN (
    SELECT tenant_id, max(extracted_at) AS listed_at FROM workspace_extracts GROUP BY ALL
) USING (tenant_id)
