-- uses: derived_reviews
SELECT
    prof_id,
    CASE WHEN count(review_id) = 0 THEN 'no_reviews' WHEN listings IS NULL THEN 'unlisted' ELSE 'both' END AS status,
    count(review_id) AS review_rows,
    count(DISTINCT review_id) AS distinct_reviews,
    avg(valid_clarity) AS avg_clarity,
    avg(valid_difficulty) AS avg_difficulty,
    max(posted_at) AS last_posted_at,
    listed_ratings,
    listed_ratings - distinct_reviews AS uncollected
FROM (FROM derived_reviews WHERE prof_id IS NOT NULL)
FULL JOIN (
    SELECT prof_id, count(*) AS listings, max(num_ratings) AS listed_ratings FROM professors GROUP BY prof_id
) USING (prof_id)
GROUP BY prof_id, listings, listed_ratings
