SELECT
    capacity_id,
    tenant_id,
    display_name,
    sku,
    state,
    region_name,
    list_sort(list_distinct(
        list_transform(coalesce(admins, []), lambda name: nullif(lower(trim(name, ' ')), ''))
    )) AS admins,
    continent,
    latitude,
    longitude,
    place
FROM latest_capacities
LEFT JOIN region_catalog USING (region_name)
