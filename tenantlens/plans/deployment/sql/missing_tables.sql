SELECT deploy_id, definition_pos, table_name, create_sql
FROM table_definitions
ANTI JOIN (
    SELECT deploy_id, display_name AS table_name FROM listed_entries WHERE listing = 'tables'
) USING (deploy_id, table_name)
WHERE table_name IS NOT NULL
