SELECT
    activity_id,
    tenant_id,
    created_at,
    published_at,
    activity_date,
    operation,
    user_id,
    workspace_id,
    artifact_id
FROM valid_activities
