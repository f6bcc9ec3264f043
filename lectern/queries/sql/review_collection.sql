-- uses: review_versions
SELECT * EXCLUDE (fetched_at)
FROM review_versions
WHERE fetch_id IN (
    SELECT min(fetch_id)
    FROM parsed_review_pages
    WHERE good AND prof_id IN (SELECT prof_id FROM professors)
    GROUP BY walk_id, request_cursor
)
