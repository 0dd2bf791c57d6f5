SELECT workspace_id, tenant_id, scanned_at, artifact.* EXCLUDE (workspace_id)
FROM latest_scans
LEFT JOIN (
    SELECT
        workspace_id,
        artifact_id,
        artifact_type,
        display_name,
        nullif(lower(trim(owner_id, ' ')), '') AS owner_id,
        modified_at AT TIME ZONE 'UTC' AS modified_at,
        coalesce(len(list_distinct(upstream_ids)), 0)::INT AS upstream_count,
        coalesce(len(datasources), 0)::INT AS datasource_count
    FROM current_artifacts
) AS artifact USING (workspace_id)
