SELECT
    tenant_id,
    activity_date,
    operation,
    count(*) AS activities,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (NOT succeeded) AS failures
FROM distinct_activities
WHERE created_at IS NOT NULL
GROUP BY ALL
