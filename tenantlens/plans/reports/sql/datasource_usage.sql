SELECT
    tenant_id,
    datasource.source_type AS source_type,
    lower(datasource.server) AS server,
    datasource.database_name AS database_name,
    count(DISTINCT artifact_id) AS artifacts,
    count(DISTINCT workspace_id) AS workspaces,
    count(DISTINCT artifact_id) FILTER (artifact_type = 'SemanticModel') AS models
FROM current_artifacts, unnest(datasources) AS element(datasource)
GROUP BY ALL
