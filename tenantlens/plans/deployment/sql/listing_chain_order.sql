WITH RECURSIVE linked AS (
    SELECT page.*, answer.page_id AS next_page
    FROM first_fetches AS page
    LEFT JOIN first_fetches AS answer
        ON answer.deploy_id = page.deploy_id
        AND answer.listing = page.listing
        AND answer.request_token = page.next_token
),
walk AS (
    SELECT page_id, next_page, [page_id] AS visited FROM linked WHERE request_token IS NULL
    UNION ALL
    SELECT linked.page_id, linked.next_page, list_append(visited, linked.page_id)
    FROM walk
    JOIN linked ON linked.page_id = walk.next_page
    WHERE NOT list_contains(visited, linked.page_id)
)
SELECT
    page_id,
    deploy_id,
    listing,
    (len(visited) - 1)::INT AS chain_pos,
    CASE
        WHEN visited IS NULL THEN NULL
        WHEN next_token IS NULL THEN 'end'
        WHEN linked.next_page IS NULL THEN 'cut'
        WHEN list_contains(visited, linked.next_page) THEN 'loop'
    END AS ending
FROM linked
LEFT JOIN walk USING (page_id)
