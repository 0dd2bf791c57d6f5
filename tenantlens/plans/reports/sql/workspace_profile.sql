WITH contents AS (
    SELECT
        workspace_id,
        list({'artifact_type': artifact_type, 'artifacts': ids} ORDER BY artifact_type) AS by_type
    FROM (
        SELECT workspace_id, artifact_type, count(DISTINCT artifact_id) AS ids
        FROM artifact_elements
        WHERE artifact_type IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
uses AS (
    SELECT workspace_id, count(*) AS activity_count, max(created_at) AS last_activity_at
    FROM distinct_activities
    GROUP BY ALL
),
top_users AS (
    SELECT workspace_id, user_id AS top_user
    FROM distinct_activities
    WHERE user_id IS NOT NULL
    GROUP BY workspace_id, user_id
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY count(*) DESC, user_id) = 1
),
failures AS (
    SELECT workspace_id, count(*) AS failed FROM refresh_runs WHERE status = 'Failed' GROUP BY ALL
)
SELECT
    workspace_id,
    workspace.display_name,
    workspace.state,
    capacity_id,
    sku,
    coalesce(by_type, []) AS artifact_types,
    coalesce(activity_count, 0) AS activities,
    last_activity_at,
    top_user,
    coalesce(failed, 0) AS failed_refreshes
FROM latest_workspaces AS workspace
LEFT JOIN latest_capacities USING (capacity_id)
LEFT JOIN contents USING (workspace_id)
LEFT JOIN uses USING (workspace_id)
LEFT JOIN top_users USING (workspace_id)
LEFT JOIN failures USING (workspace_id)
