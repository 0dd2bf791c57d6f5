WITH ranked AS (
    SELECT
        tenant_id,
        row_number() OVER (
            PARTITION BY tenant_id ORDER BY count(*) DESC, artifact_id, workspace_id
        )::INT AS place,
        workspace_id,
        artifact_id,
        count(*) AS views,
        count(DISTINCT user_id) AS viewers
    FROM distinct_activities
    WHERE operation = 'View' AND workspace_id IS NOT NULL AND artifact_id IS NOT NULL
    GROUP BY tenant_id, workspace_id, artifact_id
)
SELECT ranked.*, display_name, artifact_type
FROM ranked
LEFT JOIN current_artifacts USING (workspace_id, artifact_id)
WHERE place <= 10
