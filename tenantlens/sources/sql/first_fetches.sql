-- Of the readable pages that answer the same request, the first.
SELECT *
FROM fetched_pages
WHERE readable
QUALIFY row_number() OVER (PARTITION BY deploy_id, listing, request_token ORDER BY page_id) = 1
