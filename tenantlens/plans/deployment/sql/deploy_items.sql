-- The fold needs one type throughout, so the text travels in the old_id field.
SELECT
    deploy_id,
    item_pos,
    action,
    new_id,
    to_base64(encode(list_reduce(
        known,
        lambda so_far, pair: {
            'old_id': replace(so_far.old_id, pair.old_id, pair.new_id), 'new_id': ''
        },
        {'old_id': content, 'new_id': ''}
    ).old_id)) AS payload
FROM resolved_items
JOIN item_texts USING (deploy_id, item_pos)
JOIN known_pairs USING (deploy_id, item_pos)
