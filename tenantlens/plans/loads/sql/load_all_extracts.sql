SELECT 'activities' AS extract_name, count(*) AS records FROM valid_activities
UNION ALL
SELECT 'workspaces', count(*) FROM latest_workspaces
UNION ALL
SELECT 'capacities', count(*) FROM latest_capacities
UNION ALL
SELECT 'scan_metadata', count(*) FROM current_artifacts
UNION ALL
SELECT 'refreshables', count(*) FROM refresh_runs
UNION ALL
SELECT 'tenant_settings', count(DISTINCT (tenant_id, extracted_at::DATE, setting_name))
FROM observed_settings
UNION ALL
SELECT 'delegated_settings', count(*) FROM current_overrides
UNION ALL
SELECT 'git_connections', count(*) FROM current_git_connections
