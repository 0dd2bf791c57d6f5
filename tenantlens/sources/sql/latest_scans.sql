-- The latest scan of each workspace.
SELECT *, extracted_at AT TIME ZONE 'UTC' AS scanned_at
FROM workspace_scans
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY extracted_at DESC, record_id DESC) = 1
