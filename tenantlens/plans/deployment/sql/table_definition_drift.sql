WITH wanted AS (
    SELECT *
    FROM table_definitions
    WHERE table_name IS NOT NULL AND create_sql IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deploy_id, table_name ORDER BY definition_pos) = 1
),
traced AS (
    SELECT
        *,
        regexp_extract_all(lower(create_sql), '\w+|[^\w\s`;]') AS words,
        row_number() OVER (PARTITION BY workspace_id, table_name ORDER BY started_at, deploy_id)
            AS number,
        NOT EXISTS (
            FROM listed_entries AS entry
            WHERE entry.deploy_id = wanted.deploy_id
                AND listing = 'tables'
                AND display_name = table_name
        ) AS was_missing
    FROM wanted
    JOIN manifests USING (deploy_id, started_at)
)
SELECT
    upgrade.deploy_id,
    table_name,
    origin.deploy_id AS created_by,
    origin.create_sql AS created_as,
    upgrade.create_sql AS wanted_as
FROM traced AS upgrade
ASOF JOIN (FROM traced WHERE was_missing OR number = 1) AS origin
    USING (workspace_id, table_name, number)
WHERE upgrade.words <> origin.words
