SELECT
    activity_id,
    tenant_id,
    created_at,
    activity_date,
    operation,
    user_id,
    workspace_id,
    artifact_id,
    succeeded,
    details ->> 'client' AS client,
    try_cast(details ->> 'durationMs' AS BIGINT) AS duration_ms,
    try_cast(details ->> '$.export.rowCount' AS BIGINT) AS export_rows
FROM valid_activities
