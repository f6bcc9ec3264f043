-- uses: derived_reviews
SELECT
    prof_id,
    count(*) AS review_count,
    avg(valid_clarity) AS avg_clarity,
    avg(valid_difficulty) AS avg_difficulty,
    min(posted_at) AS first_posted_at,
    max(posted_at) AS last_posted_at
FROM (SELECT DISTINCT * FROM derived_reviews WHERE prof_id IS NOT NULL)
GROUP BY prof_id
