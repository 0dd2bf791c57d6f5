SELECT
    1 + (published_at >= '2025-03-31')::INT + (published_at >= '2025-04-14')::INT AS load_run,
    tenant_id,
    activity_date,
    count(*) AS activities,
    max(published_at) AS last_published_at
FROM valid_activities
GROUP BY ALL
