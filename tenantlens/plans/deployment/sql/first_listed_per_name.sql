SELECT
    * EXCLUDE (ids),
    list_sort(list_filter(ids, lambda id: id IS DISTINCT FROM item_id)) AS shadowed_ids
FROM (
    SELECT
        deploy_id,
        display_name,
        item_type,
        first(entry_id ORDER BY page_id, ordinal) AS item_id,
        list_distinct(list(entry_id)) AS ids
    FROM listed_entries
    WHERE listing = 'items_before'
    GROUP BY ALL
)
