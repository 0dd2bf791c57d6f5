SELECT deploy_id, landed.deploy_id IS NOT NULL AS readable, landed.* EXCLUDE (deploy_id)
FROM manifests
LEFT JOIN (
    SELECT
        deploy_id,
        doc ->> 'old_workspace' AS old_workspace,
        [
            doc ->> '$.connections.conn_pbi_service_api_admin_old',
            doc ->> '$.connections.conn_fabric_service_api_admin_old'
        ] AS old_connections,
        doc ->> '$.sqlEndPointProperties.connectionString' AS old_server,
        doc ->> '$.sqlEndPointProperties.id' AS old_database,
        json_array_length(doc, '$.items')::INT AS item_count,
        coalesce(json_array_length(doc, '$.table_definitions'), 0)::INT AS table_count
    FROM readable_manifests
) AS landed USING (deploy_id)
