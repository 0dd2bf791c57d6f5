-- Each deployment's pairs of old and new id that have both sides.
SELECT *
FROM (
    SELECT
        deploy_id,
        0 AS map_pos,
        'workspace' AS kind,
        doc ->> 'old_workspace' AS old_id,
        workspace_id AS new_id
    FROM readable_manifests
    UNION ALL
    SELECT deploy_id, map_pos, 'connection', (doc -> 'connections') ->> field, connection_id
    FROM readable_manifests
    JOIN resolved_connections USING (deploy_id)
    JOIN (
        VALUES
            (1, 'pbi-service-api admin', 'conn_pbi_service_api_admin_old'),
            (2, 'fabric-service-api admin', 'conn_fabric_service_api_admin_old')
    ) AS places (map_pos, connection_name, field) USING (connection_name)
    UNION ALL
    SELECT deploy_id, item_pos + 3, 'item', org_id, new_id
    FROM resolved_items
)
WHERE old_id <> '' AND new_id <> ''
