-- At every instant at which a run starts or ends, count the runs that are active.
WITH spans AS (
    SELECT
        capacity_id,
        midnight::DATE AS run_date,
        greatest(started_at, midnight) AS span_start,
        least(ended_at, midnight + INTERVAL 1 DAY) AS span_end
    FROM refresh_runs,
        unnest(generate_series(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY))
            AS element(midnight)
    WHERE capacity_id IS NOT NULL AND span_end > span_start
),
instants AS (
    SELECT DISTINCT capacity_id, run_date, unnest([span_start, span_end]) AS instant FROM spans
),
levels AS (
    SELECT
        capacity_id,
        run_date,
        instant,
        count(*) FILTER (span_start <= instant AND instant < span_end) AS active,
        lead(instant) OVER (PARTITION BY capacity_id, run_date ORDER BY instant) AS next_instant
    FROM instants
    JOIN spans USING (capacity_id, run_date)
    GROUP BY capacity_id, run_date, instant
)
SELECT
    capacity_id,
    run_date,
    max(active) AS peak,
    first(instant ORDER BY active DESC, instant) AS peak_at,
    sum(epoch_us(next_instant) - epoch_us(instant)) FILTER (active > 0) / 1e6 AS busy_seconds
FROM levels
GROUP BY ALL
