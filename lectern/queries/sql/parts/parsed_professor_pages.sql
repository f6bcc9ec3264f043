SELECT *, coalesce(json_type(listing, '$.edges') = 'ARRAY', false) AS good
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body -> '$.data.newSearch.teachers' END AS listing
    FROM professor_pages
)
