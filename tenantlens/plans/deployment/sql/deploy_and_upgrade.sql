WITH needs AS (
    SELECT deploy_id, 'connection' AS need FROM resolved_connections WHERE action = 'create'
    UNION ALL
    SELECT deploy_id, action FROM resolved_items
    UNION ALL
    SELECT deploy_id, 'model' FROM deployed_models WHERE listed
    UNION ALL
    SELECT deploy_id, 'table'
    FROM (
        SELECT deploy_id, table_name FROM table_definitions WHERE table_name IS NOT NULL
        EXCEPT
        SELECT deploy_id, display_name FROM listed_entries WHERE listing = 'tables'
    )
)
SELECT
    deploy_id,
    CASE
        WHEN deploy_id NOT IN (SELECT deploy_id FROM readable_manifests) THEN 'rejected'
        WHEN count(*) FILTER (need = 'update') > 0 THEN 'upgrade'
        ELSE 'install'
    END AS outcome,
    count(*) FILTER (need = 'connection') AS connections_to_create,
    count(*) FILTER (need = 'create') AS items_to_create,
    count(*) FILTER (need = 'update') AS items_to_update,
    count(*) FILTER (need = 'model') AS models_to_rebind,
    count(*) FILTER (need = 'table') AS tables_to_create
FROM manifests
LEFT JOIN needs USING (deploy_id)
GROUP BY deploy_id
