WITH RECURSIVE visible AS (
    SELECT DISTINCT nullif(lower(trim(member.user_id, ' ')), '') AS guest, artifact_id
    FROM (SELECT workspace_id, unnest(members) AS member FROM latest_scans)
    JOIN artifact_elements USING (workspace_id)
    WHERE member.user_type = 'Guest' AND guest IS NOT NULL AND artifact_id IS NOT NULL
),
reads AS (
    SELECT DISTINCT artifact_id AS reader, unnest(upstream_ids) AS upstream FROM artifact_elements
),
reached (origin, target, steps) USING KEY (origin, target) AS (
    SELECT DISTINCT artifact_id, artifact_id, 0 FROM visible
    UNION ALL
    SELECT DISTINCT reached.origin, upstream, reached.steps + 1
    FROM reached
    JOIN reads ON reader = reached.target
    ANTI JOIN recurring.reached AS known
        ON known.origin = reached.origin AND known.target = upstream
    WHERE upstream IS NOT NULL
),
carried AS (
    SELECT
        origin AS artifact_id,
        source.source_type AS source_type,
        lower(source.server) AS server,
        source.database_name AS database_name,
        min(steps) AS steps
    FROM reached
    JOIN (SELECT artifact_id AS target, unnest(datasources) AS source FROM artifact_elements)
        USING (target)
    GROUP BY ALL
),
exported AS (
    SELECT user_id AS guest, artifact_id, count(*) AS times
    FROM distinct_activities
    WHERE operation = 'Export'
    GROUP BY ALL
)
SELECT
    guest AS user_id,
    source_type,
    server,
    database_name,
    count(*) AS artifacts,
    min(steps) AS min_distance,
    coalesce(sum(times), 0)::BIGINT AS exports
FROM visible
JOIN carried USING (artifact_id)
LEFT JOIN exported USING (guest, artifact_id)
GROUP BY ALL
