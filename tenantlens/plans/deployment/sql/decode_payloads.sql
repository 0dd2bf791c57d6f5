SELECT
    deploy_id,
    item_pos,
    part_pos,
    CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN bytes IS NULL THEN 'bad_base64'
        WHEN content IS NULL THEN 'bad_utf8'
        ELSE 'ok'
    END AS state,
    octet_length(bytes)::INT AS byte_count,
    content,
    to_base64(encode(content)) AS encoded
FROM definition_parts
