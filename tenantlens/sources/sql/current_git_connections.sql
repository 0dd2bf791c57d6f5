-- The first entry of each workspace in a tenant's current extraction.
SELECT
    tenant_id,
    entry ->> 'workspaceId' AS workspace_id,
    entry ->> '$.remote.provider' AS provider,
    entry ->> '$.remote.repository' AS repository,
    entry ->> '$.remote.branch' AS branch,
    entry ->> '$.remote.folder' AS folder,
    CASE
        WHEN regexp_full_match(entry ->> 'syncedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(entry ->> 'syncedAt', '%Y-%m-%dT%H:%M:%SZ')
    END AS synced_at
FROM extract_entries
WHERE extract_name = 'git_connections' AND is_current AND workspace_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, workspace_id ORDER BY page_id, ordinal) = 1
