-- One row per part of a definition, with its bytes and its text where these are sound.
SELECT
    deploy_id,
    item_pos,
    (ordinal - 1)::INT AS part_pos,
    piece.payload AS payload,
    regexp_replace(piece.payload, '[\r\n]', '', 'g') AS compact,
    CASE
        WHEN regexp_full_match(compact, '[A-Za-z0-9+/]*={0,2}') AND length(compact) % 4 = 0
            THEN try(from_base64(compact))
    END AS bytes,
    try(decode(bytes)) AS content
FROM manifest_items, unnest(definition.parts) WITH ORDINALITY AS element(piece, ordinal)
