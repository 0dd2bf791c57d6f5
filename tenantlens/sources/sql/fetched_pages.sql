-- Each listing page once, parsed.
SELECT
    *,
    coalesce(json_type(doc, '$.value') = 'ARRAY', false) AS readable,
    nullif(doc ->> 'continuationToken', '') AS next_token
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM listing_pages)
