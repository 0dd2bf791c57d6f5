WITH old_ids AS (
    SELECT deploy_id, old_id, arg_min(kind, place) AS kind
    FROM (
        SELECT
            deploy_id,
            unnest([0, 1, 2]) AS place,
            unnest(['workspace', 'connection', 'connection']) AS kind,
            unnest([
                doc ->> 'old_workspace',
                doc ->> '$.connections.conn_pbi_service_api_admin_old',
                doc ->> '$.connections.conn_fabric_service_api_admin_old'
            ]) AS old_id
        FROM readable_manifests
        UNION ALL
        SELECT deploy_id, item_pos + 3, 'item', org_id
        FROM manifest_items
    )
    WHERE old_id <> ''
    GROUP BY ALL
),
first_pairs AS (
    SELECT deploy_id, old_id, min(map_pos) AS map_pos, arg_min(new_id, map_pos) AS new_id
    FROM identifier_pairs
    GROUP BY ALL
)
SELECT
    deploy_id,
    item_pos,
    part_pos,
    old_id,
    kind,
    new_id,
    CASE
        WHEN new_id IS NULL THEN 'no_new_id'
        WHEN part_pos > 0 THEN 'later_part'
        WHEN map_pos >= item_pos + 3 THEN 'deployed_later'
    END AS cause
FROM definition_parts
JOIN old_ids USING (deploy_id)
LEFT JOIN first_pairs USING (deploy_id, old_id)
WHERE contains(content, old_id) AND cause IS NOT NULL AND old_id IS DISTINCT FROM new_id
