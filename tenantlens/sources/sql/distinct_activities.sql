-- Each activity once, with UTC times, its day, its normalised user and its parsed details.
SELECT DISTINCT
    * REPLACE (
        created_at AT TIME ZONE 'UTC' AS created_at,
        published_at AT TIME ZONE 'UTC' AS published_at,
        nullif(lower(trim(user_id, ' ')), '') AS user_id,
        CASE WHEN json_valid(details) THEN details::JSON END AS details
    ),
    (created_at AT TIME ZONE 'UTC')::DATE AS activity_date
FROM activity_log
