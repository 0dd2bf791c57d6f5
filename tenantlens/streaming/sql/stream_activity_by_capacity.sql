SELECT
    capacity_id,
    date_trunc('hour', created_at) AS hour_start,
    sku,
    count(*) AS activities,
    count(*) FILTER (NOT succeeded) AS failures
FROM distinct_activities
LEFT JOIN latest_workspaces USING (workspace_id)
LEFT JOIN latest_capacities USING (capacity_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
