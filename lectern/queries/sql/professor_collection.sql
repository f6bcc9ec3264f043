-- uses: parsed_professor_pages
SELECT
    fetch_id,
    edge_no::INT AS edge_no,
    (edge ->> '$.node.legacyId')::BIGINT AS prof_id,
    edge ->> '$.node.firstName' AS first_name,
    edge ->> '$.node.lastName' AS last_name,
    coalesce(
        edge ->> '$.node.school.name',
        CASE WHEN json_type(edge, '$.node.school') = 'VARCHAR' THEN edge ->> '$.node.school' END,
        ''
    ) AS school_name,
    edge ->> '$.node.department' AS department,
    (edge ->> '$.node.avgRating')::DOUBLE AS avg_rating,
    (edge ->> '$.node.numRatings')::BIGINT AS num_ratings,
    (edge ->> '$.node.wouldTakeAgainPercent')::DOUBLE AS would_take_again_pct,
    (edge ->> '$.node.avgDifficulty')::DOUBLE AS avg_difficulty
FROM (
    SELECT DISTINCT ON (walk_id, request_cursor) *
    FROM parsed_professor_pages
    WHERE good AND school_id IN (SELECT school_id FROM schools)
    ORDER BY fetch_id
), unnest(json_extract(listing, '$.edges[*]')) WITH ORDINALITY AS edges(edge, edge_no)
WHERE (edge ->> '$.node.legacyId') IS NOT NULL
