SELECT
    (3 - bit_count(grouping(tenant_id, workspace_id, artifact_id)))::INT AS depth,
    tenant_id,
    workspace_id,
    artifact_id,
    count(*) AS activities,
    count(DISTINCT user_id) AS users,
    max(created_at) AS last_activity_at
FROM distinct_activities
GROUP BY ROLLUP (tenant_id, workspace_id, artifact_id)
HAVING count(*) > 0
