-- uses: parsed_review_pages, parsed_professor_pages
SELECT
    crawl,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS fetches,
    count(*) FILTER (good) AS good_pages,
    count(*) FILTER (http_status = 200 AND NOT good) AS bad_bodies,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
    count(*) FILTER (http_status IS NULL) AS connection_failures
FROM (
    SELECT 'reviews' AS crawl, fetched_at, http_status, good FROM parsed_review_pages
    UNION ALL
    SELECT 'professors', fetched_at, http_status, good FROM parsed_professor_pages
)
GROUP BY ALL
