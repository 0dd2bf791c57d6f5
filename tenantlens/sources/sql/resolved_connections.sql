-- Both connections of every deployment, with their ids in the target.
SELECT
    needed.deploy_id,
    needed.connection_name,
    if(listed.deploy_id IS NULL, 'create', 'reuse') AS action,
    if(listed.deploy_id IS NULL, created.result_id, listed.entry_id) AS connection_id
FROM (
    SELECT
        deploy_id,
        unnest(['pbi-service-api admin', 'fabric-service-api admin']) AS connection_name
    FROM manifests
) AS needed
LEFT JOIN (
    SELECT deploy_id, display_name, first(entry_id ORDER BY page_id, ordinal) AS entry_id
    FROM listed_entries
    WHERE listing = 'connections'
    GROUP BY ALL
) AS listed ON listed.deploy_id = needed.deploy_id AND display_name = connection_name
LEFT JOIN (
    SELECT deploy_id, target_name, first(result_id ORDER BY called_at, call_id) AS result_id
    FROM replies
    WHERE call_kind = 'connection' AND result_id IS NOT NULL
    GROUP BY ALL
) AS created ON created.deploy_id = needed.deploy_id AND target_name = connection_name
