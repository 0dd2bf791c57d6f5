-- The entries of readable extract pages; is_current marks the newest wholly readable extraction.
WITH parsed AS (
    SELECT *, coalesce(json_type(doc, '$.value') = 'ARRAY', false) AS readable
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM extract_pages
    )
),
judged AS (
    SELECT *, bool_and(readable) OVER (PARTITION BY extract_name, tenant_id, extracted_at) AS sound
    FROM parsed
),
dated AS (
    SELECT *, max(extracted_at) FILTER (sound) OVER (PARTITION BY extract_name, tenant_id) AS newest
    FROM judged
)
SELECT
    extract_name,
    tenant_id,
    extracted_at AT TIME ZONE 'UTC' AS extracted_at,
    dated.extracted_at = newest AS is_current,
    page_id,
    ordinal,
    entry
FROM dated, unnest(doc -> '$.value[*]') WITH ORDINALITY AS element(entry, ordinal)
WHERE readable
