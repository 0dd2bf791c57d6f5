WITH daily AS (
    SELECT workspace_id, activity_date, count(*) AS activities
    FROM distinct_activities
    WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        today.*,
        sum(if(past.activity_date >= today.activity_date - 14, past.activities, 0)) AS earlier,
        today.activity_date - min(past.activity_date) AS age
    FROM daily AS today
    JOIN daily AS past
        ON past.workspace_id = today.workspace_id AND past.activity_date < today.activity_date
    GROUP BY today.workspace_id, today.activity_date, today.activities
)
SELECT workspace_id, activity_date, activities, earlier / 14 AS baseline
FROM compared
WHERE age >= 14 AND activities >= 20 AND activities * 14 > earlier * 5
