WITH existing AS (
    SELECT *
    FROM listed_entries
    WHERE listing = 'items_before'
        AND entry_id IS NOT NULL
        AND deploy_id IN (SELECT deploy_id FROM readable_manifests)
    QUALIFY row_number() OVER (PARTITION BY deploy_id, entry_id ORDER BY page_id, ordinal) = 1
),
judged AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY deploy_id, display_name, item_type ORDER BY page_id, ordinal
        ) AS place,
        EXISTS (
            FROM manifest_items AS item
            WHERE item.deploy_id = existing.deploy_id
                AND item.display_name IS NOT DISTINCT FROM existing.display_name
                AND item.item_type IS NOT DISTINCT FROM existing.item_type
        ) AS in_manifest
    FROM existing
)
SELECT
    deploy_id,
    entry_id AS item_id,
    display_name,
    item_type,
    if(in_manifest, 'shadowed', 'not_in_manifest') AS reason
FROM judged
WHERE NOT (in_manifest AND place = 1)
