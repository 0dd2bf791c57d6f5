SELECT
    workspace_id,
    activity_date,
    count(*) AS activities,
    count(DISTINCT user_id) AS users,
    max(
        1 + (published_at >= '2025-03-31')::INT + (published_at >= '2025-04-14')::INT
    ) AS last_increment
FROM distinct_activities
WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
