-- uses: parsed_review_pages, parsed_professor_pages
WITH RECURSIVE fetches AS (
    SELECT {crawl: 'reviews', walk_id: walk_id, subject: prof_id} AS walk, * FROM parsed_review_pages
    UNION ALL BY NAME
    SELECT {crawl: 'professors', walk_id: walk_id, subject: school_id} AS walk, * FROM parsed_professor_pages
), answers AS (
    SELECT DISTINCT ON (walk, request_cursor)
        walk,
        fetch_id,
        request_cursor,
        listing ->> '$.pageInfo.endCursor' AS end_cursor,
        coalesce((listing ->> '$.pageInfo.hasNextPage') = 'true', false) AS has_next,
        json_array_length(listing, '$.edges')::BIGINT AS edges
    FROM fetches
    WHERE good
    ORDER BY fetch_id
), steps AS (
    SELECT DISTINCT
        walk, 'stopped' AS state, NULL::VARCHAR AS wanted, []::VARCHAR[] AS visited, 0::BIGINT AS edges_seen,
        []::BIGINT[] AS fetch_ids
    FROM fetches
    UNION ALL
    SELECT
        steps.walk,
        CASE
            WHEN NOT has_next THEN 'complete'
            WHEN end_cursor IS NULL OR list_contains(list_append(visited, wanted), end_cursor) THEN 'loop'
            ELSE 'stopped'
        END,
        end_cursor,
        list_append(visited, wanted),
        edges_seen + edges,
        list_append(fetch_ids, fetch_id)
    FROM steps
    JOIN answers ON answers.walk = steps.walk AND request_cursor IS NOT DISTINCT FROM wanted
    WHERE state = 'stopped'
)
SELECT DISTINCT ON (walk)
    walk,
    state,
    CASE WHEN state = 'stopped' THEN wanted END AS resume_cursor,
    len(visited) AS pages_followed,
    edges_seen,
    (SELECT count(*) FROM answers WHERE answers.walk = steps.walk) - len(visited) AS pages_unreached,
    fetch_ids
FROM steps
ORDER BY len(visited) DESC
