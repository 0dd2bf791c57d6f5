SELECT
    deploy_id,
    listing,
    (row_number() OVER listing_order - 1)::INT AS entry_pos,
    page_id,
    entry_id,
    display_name,
    item_type AS entry_type
FROM listed_entries
WHERE page_id IN (SELECT page_id FROM first_fetches)
WINDOW listing_order AS (PARTITION BY deploy_id, listing ORDER BY page_id, ordinal)
