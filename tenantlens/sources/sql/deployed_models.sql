-- Each manifest's named semantic models, and their ids after the deployment.
SELECT
    deploy_id,
    display_name AS model_name,
    entry_id AS model_id,
    page_id IS NOT NULL AS listed
FROM (
    SELECT DISTINCT deploy_id, display_name, item_type
    FROM manifest_items
    WHERE item_type = 'SemanticModel' AND display_name IS NOT NULL
)
LEFT JOIN (SELECT * FROM first_entries WHERE listing = 'items_after')
    USING (deploy_id, display_name, item_type)
