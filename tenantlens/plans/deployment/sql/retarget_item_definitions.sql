SELECT
    deploy_id,
    item_pos,
    if(
        content IS NULL,
        definition,
        {'parts': [{'payload': to_base64(encode(retargeted))}] || definition.parts[2:]}
    ) AS definition,
    retargeted IS DISTINCT FROM content AS changed
FROM (
    SELECT *, replace(content, coalesce(doc ->> 'old_workspace', ''), workspace_id) AS retargeted
    FROM item_texts
    JOIN readable_manifests USING (deploy_id)
)
