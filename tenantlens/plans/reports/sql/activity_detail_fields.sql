WITH fields AS (
    SELECT activity_id, operation, created_at, field.key AS field_name, field.type AS json_type
    FROM distinct_activities, json_each(details) AS field
    WHERE json_type(details) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY activity_id, field.key ORDER BY field.id DESC) = 1
)
SELECT
    operation,
    field_name,
    count(*) AS activities,
    count(*) FILTER (json_type = 'NULL') AS null_values,
    min(created_at) AS first_seen_at,
    max(created_at) AS last_seen_at
FROM fields
GROUP BY ALL
