-- The first element of each artifact in its workspace's latest scan.
SELECT *
FROM artifact_elements
WHERE artifact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workspace_id, artifact_id ORDER BY ordinal) = 1
