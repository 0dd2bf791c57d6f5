WITH tenants AS (
    SELECT tenant_id AS id FROM capacity_extracts
    UNION SELECT tenant_id FROM workspace_extracts
    UNION SELECT tenant_id FROM workspace_scans
    UNION SELECT tenant_id FROM activity_log
    UNION SELECT tenant_id FROM refreshable_extracts
)
SELECT
    id AS tenant_id,
    (SELECT count(*) FROM latest_capacities WHERE tenant_id = id AND state = 'Active')
        AS active_capacities,
    (SELECT count(*) FROM latest_workspaces WHERE tenant_id = id AND state = 'Active')
        AS active_workspaces,
    (SELECT count(*) FROM current_artifacts WHERE tenant_id = id) AS artifacts,
    (SELECT count(*) FROM distinct_activities WHERE tenant_id = id) AS activities,
    (SELECT count(DISTINCT user_id) FROM distinct_activities WHERE tenant_id = id) AS users,
    (SELECT count(*) FROM refresh_runs WHERE tenant_id = id AND status = 'Failed')
        AS failed_refreshes
FROM tenants
