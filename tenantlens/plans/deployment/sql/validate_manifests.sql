WITH checked AS (
    SELECT
        deploy_id,
        -1 AS item_pos,
        [
            if(doc IS NULL, 'unreadable', NULL),
            if(json_array_length(doc, '$.items') = 0, 'no_items', NULL),
            if(
                list_count(doc ->> [
                    '$.old_workspace',
                    '$.connections.conn_pbi_service_api_admin_old',
                    '$.connections.conn_fabric_service_api_admin_old',
                    '$.sqlEndPointProperties.connectionString',
                    '$.sqlEndPointProperties.id',
                    '$.table_definitions'
                ]) < 6,
                'missing_header',
                NULL
            )
        ] AS issues
    FROM manifests
    LEFT JOIN readable_manifests USING (deploy_id)
    UNION ALL
    SELECT
        deploy_id,
        item_pos,
        [
            if(coalesce(org_id, '') = '', 'missing_org_id', NULL),
            if(display_name IS NULL OR item_type IS NULL, 'missing_name', NULL),
            if(org_id <> '' AND item_pos > min(item_pos) OVER same_id, 'repeated_org_id', NULL),
            if(item_pos > min(item_pos) OVER same_name, 'repeated_name', NULL),
            if(definition IS NOT NULL AND payload IS NULL, 'no_payload', NULL),
            if(payload IS NOT NULL AND content IS NULL, 'bad_payload', NULL)
        ]
    FROM item_texts
    WINDOW
        same_id AS (PARTITION BY deploy_id, org_id),
        same_name AS (PARTITION BY deploy_id, display_name, item_type)
)
SELECT deploy_id, item_pos, issue
FROM checked, unnest(issues) AS element(issue)
WHERE issue IS NOT NULL
