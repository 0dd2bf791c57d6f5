SELECT
    activity_date,
    operation,
    count(*) AS activities,
    count(*) FILTER (NOT succeeded) AS failures,
    max(created_at) AS last_activity_at
FROM distinct_activities
WHERE created_at IS NOT NULL
GROUP BY ALL
