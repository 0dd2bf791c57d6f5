SELECT
    * EXCLUDE (definition),
    definition IS NOT NULL AS has_definition,
    coalesce(len(definition.parts), 0)::INT AS part_count,
    definition.parts[1].payload AS first_payload
FROM manifest_items
