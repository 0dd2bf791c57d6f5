WITH seen AS (
    SELECT
        *,
        extracted_at AT TIME ZONE 'UTC' AS seen_at,
        [display_name, state, capacity_id] AS shown
    FROM workspace_extracts
    QUALIFY row_number() OVER (PARTITION BY workspace_id, extracted_at ORDER BY record_id DESC) = 1
),
flagged AS (
    SELECT *, shown IS DISTINCT FROM lag(shown) OVER timeline AS is_new
    FROM seen
    WINDOW timeline AS (PARTITION BY workspace_id ORDER BY seen_at)
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY workspace_id ORDER BY seen_at)::INT AS version_no
    FROM flagged
)
SELECT
    workspace_id,
    version_no,
    display_name,
    state,
    capacity_id,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY workspace_id ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY workspace_id, version_no, display_name, state, capacity_id
