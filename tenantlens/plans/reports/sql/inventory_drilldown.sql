WITH hosted AS (
    SELECT capacity_id, region_name, continent
    FROM latest_capacities
    JOIN region_catalog USING (region_name)
)
SELECT
    (3 - bit_count(grouping(continent, region_name, capacity_id)))::INT AS depth,
    continent,
    region_name,
    capacity_id,
    count(DISTINCT workspace_id) AS workspaces,
    count(artifact_id) AS artifacts
FROM latest_workspaces
LEFT JOIN hosted USING (capacity_id)
LEFT JOIN current_artifacts USING (workspace_id)
WHERE state = 'Active'
GROUP BY ROLLUP (continent, region_name, capacity_id)
HAVING count(*) > 0
