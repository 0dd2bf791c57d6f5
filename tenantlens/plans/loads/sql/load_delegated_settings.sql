SELECT tenant_id, capacity_id, setting_name, enabled, extracted_at FROM current_overrides
