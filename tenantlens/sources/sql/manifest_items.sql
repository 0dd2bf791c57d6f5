-- One row per item of a readable manifest.
SELECT
    deploy_id,
    (ordinal - 1)::INT AS item_pos,
    item ->> 'org_id' AS org_id,
    item ->> 'displayName' AS display_name,
    item ->> 'type' AS item_type,
    json_transform(item -> 'definition', '{"parts": [{"payload": "VARCHAR"}]}') AS definition
FROM readable_manifests, unnest(doc -> '$.items[*]') WITH ORDINALITY AS element(item, ordinal)
