SELECT
    deploy_id,
    call_kind,
    count(*) AS calls,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code BETWEEN 400 AND 499 AND status_code <> 429) AS refused,
    count(*) FILTER (status_code >= 500) AS failed,
    count(*) FILTER (status_code IS NULL) AS timed_out,
    min(called_at) AS began_at,
    max(called_at) AS ended_at,
    (epoch_us(ended_at) - epoch_us(began_at)) / 1e6 AS seconds
FROM replies
GROUP BY deploy_id, call_kind
