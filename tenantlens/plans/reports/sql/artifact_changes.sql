WITH pictures AS (
    SELECT workspace_id, extracted_at AT TIME ZONE 'UTC' AS scanned_at, artifacts
    FROM workspace_scans
    WHERE artifacts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, extracted_at ORDER BY record_id DESC) = 1
),
successive AS (
    SELECT *, lag(artifacts) OVER (PARTITION BY workspace_id ORDER BY scanned_at) AS earlier
    FROM pictures
    QUALIFY earlier IS NOT NULL
),
aligned AS (
    SELECT
        workspace_id,
        scanned_at,
        id AS artifact_id,
        list_filter(earlier, lambda artifact: artifact.artifact_id = id)[1] AS older,
        list_filter(artifacts, lambda artifact: artifact.artifact_id = id)[1] AS newer
    FROM successive,
        unnest(list_distinct([a.artifact_id FOR a IN earlier || artifacts])) AS element(id)
)
SELECT
    workspace_id,
    scanned_at,
    artifact_id,
    CASE
        WHEN older IS NULL THEN 'added'
        WHEN newer IS NULL THEN 'removed'
        WHEN older.display_name IS DISTINCT FROM newer.display_name THEN 'renamed'
        WHEN older.modified_at IS DISTINCT FROM newer.modified_at THEN 'modified'
    END AS change,
    older.display_name AS old_name,
    newer.display_name AS new_name
FROM aligned
WHERE change IS NOT NULL
