WITH taken AS (
    SELECT DISTINCT tenant_id, extract_name, (extracted_at AT TIME ZONE 'UTC')::DATE AS day
    FROM (
        SELECT tenant_id, extract_name, extracted_at FROM extract_pages
        UNION ALL
        SELECT tenant_id, 'workspaces', extracted_at FROM workspace_extracts
        UNION ALL
        SELECT tenant_id, 'capacities', extracted_at FROM capacity_extracts
        UNION ALL
        SELECT tenant_id, 'scan_metadata', extracted_at FROM workspace_scans
        UNION ALL
        SELECT tenant_id, 'refreshables', extracted_at FROM refreshable_extracts
    )
),
paused AS (
    SELECT *, day - lag(day) OVER (PARTITION BY tenant_id, extract_name ORDER BY day) AS pause
    FROM taken
)
SELECT
    tenant_id,
    extract_name,
    count(*) AS extracted_days,
    max(pause)::INT AS longest_pause_days,
    max(day) AS last_extracted_on,
    (max(max(day)) OVER (PARTITION BY extract_name) - max(day))::INT AS days_behind
FROM paused
GROUP BY tenant_id, extract_name
