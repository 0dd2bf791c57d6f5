WITH upgrades AS (
    SELECT
        deploy_id,
        lag(deploy_id) OVER (
            PARTITION BY workspace_id ORDER BY started_at, deploy_id
        ) AS previous_id
    FROM readable_manifests
    QUALIFY previous_id IS NOT NULL
),
contents AS (
    SELECT
        deploy_id AS release_id,
        display_name,
        item_type,
        coalesce(list_transform(definition.parts, lambda piece: piece.payload), []) AS payloads
    FROM manifest_items
    QUALIFY row_number() OVER (
        PARTITION BY deploy_id, display_name, item_type ORDER BY item_pos
    ) = 1
)
SELECT
    deploy_id,
    display_name,
    item_type,
    previous_id AS previous_deploy_id,
    CASE
        WHEN bool_and(release_id = deploy_id) THEN 'added'
        WHEN bool_and(release_id = previous_id) THEN 'dropped'
        WHEN count(DISTINCT payloads) = 2 THEN 'changed'
    END AS change
FROM upgrades
JOIN contents ON release_id IN (deploy_id, previous_id)
GROUP BY deploy_id, display_name, item_type, previous_id
HAVING change IS NOT NULL
