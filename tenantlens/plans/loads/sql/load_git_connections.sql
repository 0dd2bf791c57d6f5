SELECT tenant_id, workspace_id, provider, repository, branch, folder, synced_at
FROM current_git_connections
