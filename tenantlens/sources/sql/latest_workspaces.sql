-- The latest extract row of each workspace.
SELECT *
FROM workspace_extracts
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY extracted_at DESC, record_id DESC) = 1
