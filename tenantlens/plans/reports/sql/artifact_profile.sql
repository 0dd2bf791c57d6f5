WITH used AS (
    SELECT
        artifact_id,
        count(*) AS activities,
        count(DISTINCT user_id) AS users,
        count(*) FILTER (NOT succeeded) AS failures,
        max(created_at) AS last_used_at,
        avg(try_cast(details ->> 'durationMs' AS BIGINT)) AS mean_duration_ms,
        sum(try_cast(details ->> '$.export.rowCount' AS BIGINT))::BIGINT AS exported_rows
    FROM distinct_activities
    GROUP BY ALL
),
refreshed AS (
    SELECT
        artifact_id,
        count(*) AS refreshes,
        count(*) FILTER (status = 'Failed') AS failed_refreshes,
        last(status ORDER BY started_at) AS last_refresh_status
    FROM refresh_runs
    GROUP BY ALL
)
SELECT
    workspace_id,
    artifact_id,
    tenant_id,
    artifact_type,
    display_name,
    coalesce(activities, 0) AS activities,
    coalesce(users, 0) AS users,
    coalesce(failures, 0) AS failures,
    last_used_at,
    mean_duration_ms,
    exported_rows,
    coalesce(refreshes, 0) AS refreshes,
    coalesce(failed_refreshes, 0) AS failed_refreshes,
    last_refresh_status
FROM current_artifacts
LEFT JOIN used USING (artifact_id)
LEFT JOIN refreshed USING (artifact_id)
