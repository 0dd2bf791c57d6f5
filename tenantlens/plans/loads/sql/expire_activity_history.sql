WITH filed AS (
    SELECT
        tenant_id,
        coalesce(created_at, published_at)::DATE AS filed_on,
        created_at IS NOT NULL AND operation IS NOT NULL AS is_valid,
        filed_on < DATE '2025-04-07' AS is_expired
    FROM distinct_activities
)
SELECT
    tenant_id,
    filed_on AS activity_date,
    count(*) FILTER (is_expired) AS archived,
    count(*) FILTER (is_valid AND NOT is_expired) AS curated,
    count(*) FILTER (NOT is_valid) AS quarantined,
    count(*) FILTER (NOT is_expired) AS raw
FROM filed
WHERE is_valid OR NOT is_expired
GROUP BY ALL
