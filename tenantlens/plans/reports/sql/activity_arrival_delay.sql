WITH delays AS (
    SELECT
        tenant_id,
        date_diff(
            'day', (created_at AT TIME ZONE 'UTC')::DATE, (published_at AT TIME ZONE 'UTC')::DATE
        )::INT AS days_late,
        count(DISTINCT activity_id) AS activities,
        count(*) - count(DISTINCT activity_id) AS extra_copies
    FROM activity_log
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(activities) OVER (PARTITION BY tenant_id ORDER BY days_late)
        / sum(activities) OVER (PARTITION BY tenant_id) AS share_arrived
FROM delays
