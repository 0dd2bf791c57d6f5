-- The first entry of each name and type in a listing.
SELECT *
FROM listed_entries
QUALIFY row_number() OVER (
    PARTITION BY deploy_id, listing, display_name, item_type ORDER BY page_id, ordinal
) = 1
