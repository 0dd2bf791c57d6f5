WITH snapshots AS (
    SELECT *, extracted_at AT TIME ZONE 'UTC' AS since
    FROM capacity_extracts
    QUALIFY row_number() OVER (PARTITION BY capacity_id, extracted_at ORDER BY record_id DESC) = 1
),
held AS (
    SELECT *, lead(since) OVER (PARTITION BY capacity_id ORDER BY since) AS held_until
    FROM snapshots
),
rented AS (
    SELECT
        capacity_id,
        midnight::DATE AS usage_date,
        sum(sku[2:]::INT * (
            epoch_us(least(held_until, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(since, midnight))
        )) / 3.6e9 AS hours
    FROM held,
        unnest(generate_series(since::DATE::TIMESTAMP, held_until, INTERVAL 1 DAY))
            AS element(midnight)
    WHERE state = 'Active' AND sku IN ('C2', 'C4', 'C8', 'C16', 'C32', 'C64', 'C128', 'C256')
    GROUP BY ALL
),
jobs (capacity_id, usage_date, workspace_id, seconds) AS (
    SELECT
        capacity_id, activity_date, workspace_id, try((details ->> 'durationMs')::BIGINT) / 1000
    FROM placed_activities
    UNION ALL
    SELECT capacity_id, started_at::DATE, workspace_id, seconds FROM refresh_runs
),
worked AS (
    SELECT capacity_id, usage_date, workspace_id, sum(seconds) AS seconds
    FROM jobs
    WHERE seconds > 0 AND workspace_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    capacity_id,
    usage_date,
    workspace_id,
    coalesce(seconds, 0) AS work_seconds,
    hours * coalesce(seconds / sum(seconds) OVER (PARTITION BY capacity_id, usage_date), 1)
        AS unit_hours
FROM rented
LEFT JOIN worked USING (capacity_id, usage_date)
WHERE hours > 0
