SELECT
    deploy_id,
    item_pos,
    display_name,
    item_type,
    action,
    if(action = 'update', new_id, 'New Item') AS existing_id
FROM resolved_items
