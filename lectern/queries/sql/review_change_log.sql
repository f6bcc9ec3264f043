-- uses: walk_endings, review_versions
WITH complete AS (
    SELECT walk.walk_id AS walk_id, walk.subject AS prof_id, fetch_id, step
    FROM walk_endings, unnest(fetch_ids) WITH ORDINALITY AS steps(fetch_id, step)
    WHERE walk.crawl = 'reviews' AND state = 'complete'
), latest AS (
    SELECT DISTINCT ON (prof_id) prof_id, walk_id
    FROM complete JOIN review_pages USING (fetch_id, walk_id, prof_id)
    ORDER BY fetched_at DESC, walk_id DESC
), crawled AS (
    SELECT DISTINCT ON (prof_id, review_id) *, true AS listed
    FROM complete JOIN latest USING (prof_id, walk_id) JOIN review_versions USING (fetch_id, prof_id)
    ORDER BY step DESC, edge_no DESC
), compared AS (
    SELECT prof_id, review_id, listed, kept, [
        name FOR name IN [
            if(s.clarity_rating IS DISTINCT FROM c.clarity_rating, 'clarity_rating', NULL),
            if(s.difficulty_rating IS DISTINCT FROM c.difficulty_rating, 'difficulty_rating', NULL),
            if(s.class_name IS DISTINCT FROM c.class_name, 'class_name', NULL),
            if(trim(regexp_replace(coalesce(s.comment_text, ''), '[\p{Cc}\pZ]+', ' ', 'g')) <> c.comment_text,
                'comment_text', NULL),
            if(s.date_text IS DISTINCT FROM c.date_text, 'date_text', NULL),
            if(coalesce(s.rating_tags, '') <> coalesce(c.rating_tags, ''), 'rating_tags', NULL)
        ] IF name IS NOT NULL
    ] AS differing
    FROM (SELECT *, true AS kept FROM reviews) AS s FULL JOIN crawled AS c USING (prof_id, review_id)
)
SELECT
    prof_id,
    review_id,
    walk_id,
    count(kept) AS stored_rows,
    CASE
        WHEN count(kept) = 0 THEN 'new'
        WHEN count(listed) = 0 THEN 'removed'
        WHEN min(len(differing)) = 0 THEN 'unchanged'
        ELSE 'edited'
    END AS change,
    if(change = 'edited', list_sort(list_distinct(flatten(list(differing)))), []) AS changed_columns
FROM compared JOIN latest USING (prof_id)
GROUP BY prof_id, review_id, walk_id
