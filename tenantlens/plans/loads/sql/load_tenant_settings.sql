SELECT
    tenant_id,
    extracted_at::DATE AS snapshot_date,
    setting_name,
    area,
    enabled,
    delegated,
    security_groups
FROM observed_settings
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, snapshot_date, setting_name ORDER BY extracted_at DESC
) = 1
