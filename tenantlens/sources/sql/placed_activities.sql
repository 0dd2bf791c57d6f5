-- Each timed activity with the type and the capacity that its workspace had at that moment.
WITH placements AS (
    SELECT *, extracted_at AT TIME ZONE 'UTC' AS since
    FROM workspace_extracts
    QUALIFY row_number() OVER (PARTITION BY workspace_id, extracted_at ORDER BY record_id DESC) = 1
)
SELECT activity.*, workspace_type, capacity_id
FROM (SELECT * FROM distinct_activities WHERE created_at IS NOT NULL) AS activity
ASOF LEFT JOIN placements ON placements.workspace_id = activity.workspace_id AND created_at >= since
