WITH endpoints AS (
    SELECT
        deploy_id,
        doc ->> '$.sqlEndPointProperties.connectionString' AS old_server,
        doc ->> '$.sqlEndPointProperties.id' AS old_database,
        endpoint ->> 'connectionString' AS new_server,
        endpoint ->> 'id' AS new_database
    FROM readable_manifests
    JOIN listed_entries USING (deploy_id)
    WHERE listing = 'lakehouses' AND display_name = 'Main_Lakehouse'
    QUALIFY row_number() OVER (PARTITION BY deploy_id ORDER BY page_id, ordinal) = 1
)
SELECT
    model.deploy_id,
    model_name,
    model_id,
    CASE WHEN old_server || old_database || new_server || new_database IS NOT NULL THEN [{
        'datasourceSelector': {
            'datasourceType': 'Sql',
            'connectionDetails': {'server': old_server, 'database': old_database}
        },
        'connectionDetails': {'server': new_server, 'database': new_database}
    }] END AS update_details,
    coalesce(list_contains(first_codes, 200), false) AS rebound
FROM deployed_models AS model
LEFT JOIN endpoints USING (deploy_id)
LEFT JOIN rebind_tries AS tries ON tries.deploy_id = model.deploy_id AND target_name = model_name
