SELECT
    workspace_id,
    artifact_id,
    artifact_type,
    modified_at AT TIME ZONE 'UTC' AS modified_at,
    last_used_at,
    (DATE '2025-04-28' - last_used_at::DATE)::INT AS idle_days
FROM current_artifacts
LEFT JOIN (
    SELECT artifact_id, max(created_at) AS last_used_at FROM distinct_activities GROUP BY ALL
) USING (artifact_id)
WHERE last_used_at IS NULL OR last_used_at < '2025-03-29'
