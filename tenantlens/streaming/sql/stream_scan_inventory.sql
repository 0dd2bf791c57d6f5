SELECT
    workspace_id,
    artifact_id,
    tenant_id,
    scanned_at,
    artifact_type,
    display_name,
    modified_at AT TIME ZONE 'UTC' AS modified_at
FROM current_artifacts
