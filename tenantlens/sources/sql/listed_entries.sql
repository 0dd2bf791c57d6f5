-- One row per entry of a readable listing page.
SELECT
    deploy_id,
    listing,
    page_id,
    ordinal,
    entry ->> 'id' AS entry_id,
    if(listing = 'tables', entry ->> 'name', entry ->> 'displayName') AS display_name,
    entry ->> 'type' AS item_type,
    entry -> '$.properties.sqlEndpointProperties' AS endpoint
FROM fetched_pages, unnest(doc -> '$.value[*]') WITH ORDINALITY AS element(entry, ordinal)
WHERE readable
