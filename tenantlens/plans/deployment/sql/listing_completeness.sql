WITH unanswered AS (
    SELECT deploy_id, listing, list(next_token ORDER BY next_token) AS tokens
    FROM (
        SELECT deploy_id, listing, next_token FROM fetched_pages WHERE readable
        EXCEPT
        SELECT deploy_id, listing, request_token FROM fetched_pages WHERE readable
    )
    WHERE next_token IS NOT NULL
    GROUP BY ALL
),
listings AS (
    SELECT
        deploy_id,
        listing,
        count(*) AS pages,
        count(*) FILTER (NOT readable) AS unreadable_pages,
        bool_or(readable AND request_token IS NULL) AS has_first,
        bool_or(readable AND next_token IS NULL) AS has_last
    FROM fetched_pages
    GROUP BY ALL
)
SELECT
    listings.*,
    coalesce(tokens, []) AS missing_tokens,
    has_first AND has_last AND tokens IS NULL AS complete
FROM listings
LEFT JOIN unanswered USING (deploy_id, listing)
