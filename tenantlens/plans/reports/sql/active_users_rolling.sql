WITH visits AS (
    SELECT DISTINCT
        tenant_id,
        user_id,
        activity_date AS visited_on,
        min(activity_date) OVER (PARTITION BY tenant_id, user_id) AS first_visit
    FROM distinct_activities
    WHERE created_at IS NOT NULL AND user_id IS NOT NULL
),
calendar AS (
    SELECT
        tenant_id,
        unnest(generate_series(min(visited_on), max(visited_on), INTERVAL 1 DAY))::DATE AS today
    FROM visits
    GROUP BY tenant_id
)
SELECT
    tenant_id,
    today AS activity_date,
    count(DISTINCT user_id) FILTER (visited_on = today) AS users_1d,
    count(DISTINCT user_id) FILTER (visited_on BETWEEN today - 6 AND today) AS users_7d,
    count(DISTINCT user_id) FILTER (visited_on BETWEEN today - 27 AND today) AS users_28d,
    count(DISTINCT user_id) FILTER (first_visit = today) AS new_users
FROM calendar
JOIN visits USING (tenant_id)
GROUP BY ALL
