WITH runs AS (
    SELECT
        *,
        started_at::DATE AS run_date,
        count(*) OVER (PARTITION BY capacity_id, started_at::DATE, status, error_code) AS alike
    FROM refresh_runs
)
SELECT
    capacity_id,
    run_date,
    count(*) AS runs,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (status = 'Failed') AS failed,
    failed / nullif(completed + failed, 0) AS failure_rate,
    median(seconds) FILTER (status = 'Completed') AS median_seconds,
    first(error_code ORDER BY alike DESC, error_code)
        FILTER (status = 'Failed' AND error_code IS NOT NULL) AS top_error
FROM runs
GROUP BY capacity_id, run_date
