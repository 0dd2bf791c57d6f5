WITH sightings AS (
    SELECT *
    FROM capacity_extracts
    QUALIFY row_number() OVER (PARTITION BY capacity_id, extracted_at ORDER BY record_id DESC) = 1
),
spans AS (
    SELECT
        capacity_id,
        state,
        CASE
            WHEN sku IN ('C2', 'C4', 'C8', 'C16', 'C32', 'C64', 'C128', 'C256') THEN sku[2:]::INT
        END AS units,
        (lead(epoch_us(extracted_at)) OVER timeline - epoch_us(extracted_at)) / 3.6e9 AS hours
    FROM sightings
    WINDOW timeline AS (PARTITION BY capacity_id ORDER BY extracted_at)
),
rented AS (
    SELECT capacity_id, sum(units * hours) AS rented_hours
    FROM spans
    WHERE state = 'Active'
    GROUP BY ALL
),
hosted AS (
    SELECT capacity_id, count(*) AS workspaces
    FROM latest_workspaces
    WHERE state = 'Active'
    GROUP BY ALL
),
used AS (
    SELECT capacity_id, count(*) AS uses FROM placed_activities GROUP BY ALL
),
refreshed AS (
    SELECT capacity_id, sum(seconds) AS refresh_seconds FROM refresh_runs GROUP BY ALL
)
SELECT
    capacity_id,
    tenant_id,
    sku,
    state,
    coalesce(rented_hours, 0) AS unit_hours,
    coalesce(workspaces, 0) AS workspaces,
    coalesce(uses, 0) AS activities,
    coalesce(refresh_seconds / 3600, 0) AS refresh_hours,
    activities / nullif(unit_hours, 0) AS activities_per_unit_hour
FROM latest_capacities
LEFT JOIN rented USING (capacity_id)
LEFT JOIN hosted USING (capacity_id)
LEFT JOIN used USING (capacity_id)
LEFT JOIN refreshed USING (capacity_id)
