-- The text is cut into words and the gaps between them; a token is a word that is a GUID.
WITH pieces AS (
    SELECT
        deploy_id,
        item_pos,
        ordinal,
        piece,
        regexp_full_match(piece, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
            AS is_token
    FROM item_texts,
        unnest([''] || regexp_extract_all(content, '[\w-]+|[^\w-]+'))
            WITH ORDINALITY AS element(piece, ordinal)
    WHERE content IS NOT NULL
),
matched AS (
    SELECT pieces.*, arg_min(new_id, map_pos) AS new_id
    FROM pieces
    LEFT JOIN identifier_pairs AS pair
        ON pair.deploy_id = pieces.deploy_id
        AND old_id = if(is_token, piece, NULL)
        AND map_pos < item_pos + 3
    GROUP BY ALL
)
SELECT
    deploy_id,
    item_pos,
    to_base64(encode(string_agg(coalesce(new_id, piece), '' ORDER BY ordinal))) AS payload,
    count(*) FILTER (is_token)::INT AS tokens,
    count(new_id)::INT AS replaced
FROM matched
GROUP BY ALL
