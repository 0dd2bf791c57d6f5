-- Covers column lists of plain types. For any other list, only Spark can say whether it is valid.
WITH earliest AS (
    SELECT
        lower(table_name) AS table_name,
        regexp_extract(lower(create_sql), '\((.*)\)', 1) AS column_list
    FROM table_definitions
    WHERE table_name <> ''
        AND table_name = regexp_extract(
            create_sql, '(?i)^CREATE TABLE (\w+) \(\w+ \w+(, \w+ \w+)*\)$', 1
        )
    QUALIFY row_number() OVER (
        PARTITION BY lower(table_name) ORDER BY started_at, deploy_id, definition_pos
    ) = 1
)
SELECT
    table_name,
    (ordinal - 1)::INT AS column_pos,
    split_part(declared, ' ', 1) AS column_name,
    split_part(declared, ' ', 2) AS data_type
FROM earliest, unnest(string_split(column_list, ', ')) WITH ORDINALITY AS element(declared, ordinal)
