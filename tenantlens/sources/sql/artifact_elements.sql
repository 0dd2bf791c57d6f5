-- Every element of the artifact lists of the latest scans.
SELECT workspace_id, tenant_id, scanned_at, ordinal, artifact.*
FROM latest_scans, unnest(artifacts) WITH ORDINALITY AS element(artifact, ordinal)
