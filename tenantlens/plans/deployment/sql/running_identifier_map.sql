SELECT
    deploy_id,
    item_pos,
    known,
    len(list_filter(known, lambda pair: pair.old_id = org_id)) > 0 AS already_mapped
FROM manifest_items
JOIN known_pairs USING (deploy_id, item_pos)
