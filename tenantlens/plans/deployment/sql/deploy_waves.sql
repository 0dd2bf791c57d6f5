-- A wave is the longest chain of dependencies; only a circle gives one as long as the manifest.
WITH RECURSIVE needs AS (
    SELECT deploy_id, item_pos, target_pos FROM item_mentions WHERE target_pos <> item_pos
),
chains AS (
    SELECT deploy_id, item_pos, 0 AS steps, count(*) OVER (PARTITION BY deploy_id) AS item_count
    FROM manifest_items
    UNION
    SELECT needs.deploy_id, needs.item_pos, steps + 1, item_count
    FROM chains
    JOIN needs ON needs.deploy_id = chains.deploy_id AND needs.target_pos = chains.item_pos
    WHERE steps < item_count
),
waves AS (
    SELECT deploy_id, item_pos, nullif(max(steps), max(item_count))::INT AS wave
    FROM chains
    GROUP BY ALL
)
SELECT deploy_id, item_pos, count(target_pos)::INT AS dependencies, wave
FROM waves
LEFT JOIN needs USING (deploy_id, item_pos)
GROUP BY ALL
