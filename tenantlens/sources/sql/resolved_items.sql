-- Every item with what is done to it and its id in the target.
SELECT
    item.*,
    if(listed.deploy_id IS NULL, 'create', 'update') AS action,
    if(listed.deploy_id IS NULL, created.result_id, listed.entry_id) AS new_id
FROM manifest_items AS item
LEFT JOIN (SELECT * FROM first_entries WHERE listing = 'items_before') AS listed
    ON listed.deploy_id = item.deploy_id
    AND listed.display_name IS NOT DISTINCT FROM item.display_name
    AND listed.item_type IS NOT DISTINCT FROM item.item_type
LEFT JOIN (
    SELECT deploy_id, item_pos, first(result_id ORDER BY called_at, call_id) AS result_id
    FROM replies
    WHERE call_kind IN ('item', 'poll')
        AND (result_id IS NOT NULL OR status IN ('Succeeded', 'Failed'))
    GROUP BY ALL
) AS created ON created.deploy_id = item.deploy_id AND created.item_pos = item.item_pos
