-- uses: parsed_review_pages
SELECT
    fetched_at,
    fetch_id,
    edge_no::INT AS edge_no,
    (edge ->> '$.node.legacyId')::BIGINT AS review_id,
    prof_id,
    (edge ->> '$.node.clarityRating')::DOUBLE AS clarity_rating,
    (edge ->> '$.node.difficultyRating')::DOUBLE AS difficulty_rating,
    edge ->> '$.node.class' AS class_name,
    trim(regexp_replace(coalesce(edge ->> '$.node.comment', ''), '[\p{Cc}\pZ]+', ' ', 'g')) AS comment_text,
    edge ->> '$.node.date' AS date_text,
    edge ->> '$.node.ratingTags' AS rating_tags
FROM parsed_review_pages, unnest(json_extract(listing, '$.edges[*]')) WITH ORDINALITY AS edges(edge, edge_no)
WHERE good AND (edge ->> '$.node.legacyId') IS NOT NULL
