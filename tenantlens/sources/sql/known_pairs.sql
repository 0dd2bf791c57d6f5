-- For each item, the pairs before its own, in order.
SELECT
    item.deploy_id,
    item.item_pos,
    coalesce(
        list({'old_id': old_id, 'new_id': new_id} ORDER BY map_pos) FILTER (map_pos IS NOT NULL), []
    ) AS known
FROM manifest_items AS item
LEFT JOIN identifier_pairs AS pair
    ON pair.deploy_id = item.deploy_id AND pair.map_pos < item.item_pos + 3
GROUP BY ALL
