SELECT *, coalesce(json_type(listing, '$.edges') = 'ARRAY', false) AS good
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(repaired) THEN repaired -> '$.data.node.ratings' END AS listing
    FROM (
        SELECT *, regexp_replace(body, '(?i)(\\\\|\\ud[89ab]..\\ud[c-f]..)|\\ud[89a-f]..', '\1', 'g') AS repaired
        FROM review_pages
    )
)
