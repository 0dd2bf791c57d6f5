SELECT
    item.deploy_id,
    item_pos,
    max(entry_id) FILTER (listing = 'items_before') AS id_before,
    max(entry_id) FILTER (listing = 'items_after') AS id_after,
    CASE
        WHEN id_before IS NULL AND id_after IS NULL THEN 'absent'
        WHEN id_before IS NULL THEN 'created'
        WHEN id_after IS NULL THEN 'lost'
        WHEN id_before = id_after THEN 'kept'
        ELSE 'other_id'
    END AS verdict
FROM manifest_items AS item
LEFT JOIN first_entries AS listed
    ON listed.deploy_id = item.deploy_id
    AND listed.display_name IS NOT DISTINCT FROM item.display_name
    AND listed.item_type IS NOT DISTINCT FROM item.item_type
GROUP BY item.deploy_id, item_pos
