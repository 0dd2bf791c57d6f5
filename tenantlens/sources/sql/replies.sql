-- Each service call once, with its time in UTC.
SELECT DISTINCT * REPLACE (called_at AT TIME ZONE 'UTC' AS called_at)
FROM service_calls
