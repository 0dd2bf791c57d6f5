SELECT
    tenant_id,
    activity_date,
    count(*) AS activities,
    count(*) FILTER (published_at >= '2025-04-07') AS added
FROM valid_activities
WHERE published_at < '2025-04-07' OR activity_date BETWEEN '2025-03-31' AND '2025-04-09'
GROUP BY ALL
