WITH placements AS (
    SELECT
        workspace_id,
        extracted_at AT TIME ZONE 'UTC' AS since,
        first(capacity_id ORDER BY record_id DESC) AS capacity_id
    FROM workspace_extracts
    GROUP BY ALL
),
hosted AS (
    SELECT capacity_id, region_name, continent
    FROM latest_capacities
    JOIN region_catalog USING (region_name)
)
SELECT
    activity_date,
    region_name,
    continent,
    count(*) AS activities,
    count(DISTINCT activity.workspace_id) AS workspaces
FROM distinct_activities AS activity
ASOF LEFT JOIN placements ON placements.workspace_id = activity.workspace_id AND created_at >= since
LEFT JOIN hosted USING (capacity_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
