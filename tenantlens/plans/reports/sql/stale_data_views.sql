WITH RECURSIVE outcomes AS (
    SELECT artifact_id AS model_id, ended_at, arg_max(status, started_at) AS status
    FROM refresh_runs
    WHERE status IN ('Completed', 'Failed') AND ended_at >= started_at
    GROUP BY ALL
),
shown AS (
    SELECT model_id, model_id AS artifact_id FROM outcomes
    UNION
    SELECT model_id, reader
    FROM shown
    JOIN (SELECT artifact_id AS reader, unnest(upstream_ids) AS upstream FROM artifact_elements)
        ON upstream = artifact_id
),
model_views AS (
    SELECT model_id, created_at, activity_date, user_id
    FROM distinct_activities
    JOIN shown USING (artifact_id)
    WHERE operation = 'View'
)
SELECT
    model_views.model_id,
    activity_date AS view_date,
    count(*) AS views,
    count(DISTINCT user_id) AS viewers
FROM model_views
ASOF JOIN outcomes ON outcomes.model_id = model_views.model_id AND created_at >= ended_at
WHERE status = 'Failed'
GROUP BY ALL
