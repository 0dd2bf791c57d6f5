SELECT deploy_id, connection_name, action, connection_id FROM resolved_connections
