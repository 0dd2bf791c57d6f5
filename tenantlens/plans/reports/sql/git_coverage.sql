SELECT
    tenant_id,
    count(*) AS workspaces,
    count(git.workspace_id) AS connected,
    count(DISTINCT repository) AS repositories,
    connected / workspaces AS coverage
FROM latest_workspaces
LEFT JOIN current_git_connections AS git USING (tenant_id, workspace_id)
WHERE state = 'Active' AND workspace_type = 'Workspace'
GROUP BY tenant_id
