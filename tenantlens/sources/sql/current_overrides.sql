-- The first override of each capacity and setting in a tenant's current extraction.
SELECT
    tenant_id,
    entry ->> 'capacityId' AS capacity_id,
    override ->> 'settingName' AS setting_name,
    (override ->> 'enabled')::BOOLEAN AS enabled,
    extracted_at
FROM extract_entries, unnest(entry -> '$.overrides[*]') WITH ORDINALITY AS element(override, place)
WHERE extract_name = 'delegated_settings'
    AND is_current
    AND capacity_id IS NOT NULL
    AND setting_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, capacity_id, setting_name ORDER BY page_id, ordinal, place
) = 1
