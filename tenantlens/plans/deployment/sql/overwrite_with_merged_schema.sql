SELECT capacity_id, display_name, sku, NULL::VARCHAR AS state, region_name
FROM capacity_extracts
WHERE extracted_at >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY capacity_id ORDER BY extracted_at DESC, record_id DESC) = 1
