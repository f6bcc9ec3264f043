-- uses: judged_reviews
SELECT
    *,
    CASE
        WHEN noise IS NOT NULL THEN noise
        WHEN stated IS NULL THEN 'missing_rating'
        WHEN prof_id IS NULL THEN 'missing_professor'
        WHEN comment_clean = '' THEN 'blank_comment'
        WHEN stated NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
        ELSE 'kept'
    END AS outcome
FROM (
    SELECT 'clarity' AS target_col, clarity_rating AS stated, * FROM judged_reviews
    UNION ALL
    SELECT 'difficulty', difficulty_rating, * FROM judged_reviews
)
