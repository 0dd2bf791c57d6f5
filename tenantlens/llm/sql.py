"""DuckDB SQL reference implementations of two of the queries, used by the tests."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents
    LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL
),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION
    SELECT origin, partner FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    size AS n_shingles,
    (SELECT min(reached.doc_id) FROM reached WHERE origin = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT
        doc_id,
        place,
        line,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
    FROM documents,
        unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS element(line, place)
),
judged AS (
    SELECT
        *,
        length(line_key) >= 40
            AND count(DISTINCT doc_id) OVER holders >= 5
            AND doc_id < max(doc_id) OVER holders AS is_dropped
    FROM lines
    WINDOW holders AS (PARTITION BY line_key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY ALL
"""
