WITH visits AS (
    SELECT DISTINCT tenant_id, user_id, date_trunc('week', activity_date)::DATE AS week
    FROM distinct_activities
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (
    SELECT
        tenant_id,
        user_id,
        min(week) AS cohort_week,
        count(*) OVER (PARTITION BY tenant_id, min(week)) AS cohort_size
    FROM visits
    GROUP BY tenant_id, user_id
)
SELECT
    tenant_id,
    cohort_week,
    ((week - cohort_week) // 7)::INT AS weeks_later,
    count(*) AS users,
    count(*) / any_value(cohort_size) AS retained
FROM visits
JOIN cohorts USING (tenant_id, user_id)
GROUP BY ALL
