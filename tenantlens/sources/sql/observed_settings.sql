-- The first entry of each named setting in an extraction.
SELECT
    tenant_id,
    extracted_at,
    is_current,
    entry ->> 'settingName' AS setting_name,
    entry ->> 'area' AS area,
    (entry ->> 'enabled')::BOOLEAN AS enabled,
    (entry ->> 'delegated')::BOOLEAN AS delegated,
    coalesce(list_sort(list_distinct(entry ->> '$.securityGroups[*]')), []) AS security_groups
FROM extract_entries
WHERE extract_name = 'tenant_settings' AND setting_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, extracted_at, setting_name ORDER BY page_id, ordinal
) = 1
