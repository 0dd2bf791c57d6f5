WITH owned AS (
    SELECT
        workspace_id,
        artifact_id,
        tenant_id,
        artifact_type,
        nullif(lower(trim(owner_id, ' ')), '') AS owner_id
    FROM current_artifacts
),
teams AS (
    SELECT workspace_id, list(lower(trim(member.user_id, ' '))) AS names
    FROM latest_scans, unnest(members) AS element(member)
    WHERE trim(member.user_id, ' ') <> ''
    GROUP BY ALL
),
sightings AS (
    SELECT tenant_id, user_id AS owner_id, max(created_at) AS owner_last_seen_at
    FROM distinct_activities
    GROUP BY ALL
)
SELECT
    owned.*,
    owner_last_seen_at,
    CASE
        WHEN owner_id IS NULL THEN 'no_owner'
        WHEN NOT list_contains(names, owner_id) THEN 'not_a_member'
        WHEN owner_last_seen_at IS NULL OR owner_last_seen_at < '2025-03-29' THEN 'inactive'
    END AS reason
FROM owned
LEFT JOIN teams USING (workspace_id)
LEFT JOIN sightings USING (tenant_id, owner_id)
WHERE reason IS NOT NULL
