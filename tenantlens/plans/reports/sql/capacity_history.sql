WITH seen AS (
    SELECT *, extracted_at AT TIME ZONE 'UTC' AS seen_at, [sku, state, region_name] AS shown
    FROM capacity_extracts
    QUALIFY row_number() OVER (PARTITION BY capacity_id, extracted_at ORDER BY record_id DESC) = 1
),
flagged AS (
    SELECT *, shown IS DISTINCT FROM lag(shown) OVER timeline AS is_new
    FROM seen
    WINDOW timeline AS (PARTITION BY capacity_id ORDER BY seen_at)
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY capacity_id ORDER BY seen_at)::INT AS version_no
    FROM flagged
)
SELECT
    capacity_id,
    version_no,
    sku,
    state,
    region_name,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY capacity_id ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY capacity_id, version_no, sku, state, region_name
