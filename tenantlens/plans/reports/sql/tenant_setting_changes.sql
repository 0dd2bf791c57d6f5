WITH compared AS (
    SELECT
        *,
        lag(enabled) OVER timeline AS old_enabled,
        lag(security_groups) OVER timeline AS old_groups
    FROM observed_settings
    WINDOW timeline AS (PARTITION BY tenant_id, setting_name ORDER BY extracted_at)
)
SELECT
    tenant_id,
    setting_name,
    extracted_at AS changed_at,
    old_enabled,
    enabled AS new_enabled,
    list_filter(security_groups, lambda name: NOT list_contains(old_groups, name)) AS groups_added,
    list_filter(old_groups, lambda name: NOT list_contains(security_groups, name)) AS groups_removed
FROM compared
WHERE old_groups IS NOT NULL
    AND (enabled IS DISTINCT FROM old_enabled OR security_groups <> old_groups)
