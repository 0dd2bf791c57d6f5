SELECT
    artifact_id,
    count(*) AS runs,
    avg(seconds) AS mean_seconds,
    regr_slope(seconds, epoch_us(started_at) / 86400e6) AS seconds_per_day
FROM refresh_runs
WHERE status = 'Completed' AND seconds IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
