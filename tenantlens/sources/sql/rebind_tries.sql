-- The status codes of each model's first three rebind calls.
SELECT deploy_id, target_name, list(status_code ORDER BY called_at, call_id)[1:3] AS first_codes
FROM replies
WHERE call_kind = 'rebind'
GROUP BY ALL
