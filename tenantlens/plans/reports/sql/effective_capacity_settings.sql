SELECT
    capacity_id,
    setting_name,
    tenant_id,
    setting.enabled AS tenant_enabled,
    if(delegated AND override.enabled IS NOT NULL, override.enabled, setting.enabled) AS enabled,
    if(delegated AND override.enabled IS NOT NULL, 'capacity', 'tenant') AS decided_by
FROM latest_capacities
JOIN observed_settings AS setting USING (tenant_id)
LEFT JOIN current_overrides AS override USING (tenant_id, capacity_id, setting_name)
WHERE is_current
