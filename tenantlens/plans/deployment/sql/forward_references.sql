SELECT
    deploy_id,
    item_pos,
    old_id,
    target_pos,
    if(target_pos = item_pos, 'self', 'forward') AS kind,
    (len(string_split(content, old_id)) - 1)::INT AS occurrences
FROM item_mentions
WHERE target_pos >= item_pos
