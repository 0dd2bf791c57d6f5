SELECT
    failure.artifact_id,
    min(failure.started_at) AS first_failed_at,
    max(failure.started_at) AS last_failed_at,
    count(*) AS failures,
    last(failure.error_code ORDER BY failure.started_at) AS last_error,
    success.started_at AS recovered_at
FROM (SELECT * FROM refresh_runs WHERE status = 'Failed') AS failure
ASOF LEFT JOIN (SELECT * FROM refresh_runs WHERE status = 'Completed') AS success
    ON success.artifact_id = failure.artifact_id AND failure.started_at < success.started_at
GROUP BY ALL
HAVING count(*) >= 2
