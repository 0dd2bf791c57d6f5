WITH workspace_states AS (
    SELECT workspace_id, workspace_type, extracted_at AT TIME ZONE 'UTC' AS since
    FROM workspace_extracts
    QUALIFY row_number() OVER (PARTITION BY workspace_id, extracted_at ORDER BY record_id DESC) = 1
),
sizes AS (
    SELECT capacity_id, sku, extracted_at AT TIME ZONE 'UTC' AS since
    FROM capacity_extracts
    QUALIFY row_number() OVER (PARTITION BY capacity_id, extracted_at ORDER BY record_id DESC) = 1
),
known_artifacts AS (
    SELECT
        workspace_id,
        artifact.artifact_id AS artifact_id,
        last(artifact.artifact_type ORDER BY extracted_at, record_id, -ordinal) AS artifact_type
    FROM workspace_scans, unnest(artifacts) WITH ORDINALITY AS element(artifact, ordinal)
    GROUP BY ALL
),
facts AS (
    SELECT
        tenant_id, created_at AS moment, workspace_id, artifact_id, workspace_type, capacity_id,
        user_id, true AS is_activity
    FROM placed_activities
    WHERE operation IS NOT NULL
    UNION ALL
    SELECT
        tenant_id, started_at, run.workspace_id, artifact_id, workspace_type, capacity_id,
        NULL, false
    FROM refresh_runs AS run
    ASOF LEFT JOIN workspace_states AS seen
        ON seen.workspace_id = run.workspace_id AND started_at >= since
)
SELECT
    tenant_id,
    date_trunc('week', moment)::DATE AS week_start,
    workspace_type,
    sku,
    artifact_type,
    count(*) FILTER (is_activity) AS activities,
    count(*) FILTER (NOT is_activity) AS refreshes,
    count(DISTINCT user_id) AS users
FROM facts
ASOF LEFT JOIN sizes ON sizes.capacity_id = facts.capacity_id AND moment >= since
LEFT JOIN known_artifacts USING (workspace_id, artifact_id)
GROUP BY ALL
