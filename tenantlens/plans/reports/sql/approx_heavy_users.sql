SELECT user_id, count(*) AS activities, (sum(count(*)) OVER ())::BIGINT AS total
FROM distinct_activities
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY activities * 500 >= total
