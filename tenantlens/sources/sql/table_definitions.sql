-- One row per table definition of a readable manifest.
SELECT
    deploy_id,
    started_at,
    (ordinal - 1)::INT AS definition_pos,
    definition ->> 'table' AS table_name,
    definition ->> 'create_sql' AS create_sql
FROM readable_manifests,
    unnest(doc -> '$.table_definitions[*]') WITH ORDINALITY AS element(definition, ordinal)
