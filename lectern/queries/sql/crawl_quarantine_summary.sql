-- uses: parsed_review_pages, parsed_professor_pages
WITH captured AS (
    SELECT 'reviews' AS crawl, * FROM parsed_review_pages
    UNION ALL BY NAME
    SELECT 'professors' AS crawl, * FROM parsed_professor_pages
)
SELECT crawl, reason, count(*) AS rejected, count(DISTINCT fetch_id) AS fetches, count(DISTINCT walk_id) AS walks
FROM (
    SELECT
        crawl, fetch_id, walk_id,
        CASE
            WHEN http_status IS NULL THEN 'connection_failure'
            WHEN http_status = 429 THEN 'throttled'
            WHEN http_status = 200 THEN 'bad_body'
            ELSE 'http_error'
        END AS reason
    FROM captured
    WHERE NOT good
    UNION ALL
    SELECT crawl, fetch_id, walk_id, 'edge_without_id'
    FROM captured, unnest(json_extract(listing, '$.edges[*]')) AS edges(edge)
    WHERE good AND (edge ->> '$.node.legacyId') IS NULL
)
GROUP BY crawl, reason
