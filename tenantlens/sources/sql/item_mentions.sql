-- The ids of its manifest that each item's text contains, and which item first bears them.
SELECT item.deploy_id, item.item_pos, item.content, bearer.org_id AS old_id, bearer.target_pos
FROM item_texts AS item
JOIN (
    SELECT deploy_id, org_id, min(item_pos) AS target_pos
    FROM manifest_items
    WHERE org_id <> ''
    GROUP BY ALL
) AS bearer ON bearer.deploy_id = item.deploy_id AND contains(item.content, bearer.org_id)
