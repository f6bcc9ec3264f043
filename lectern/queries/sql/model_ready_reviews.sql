-- uses: encoded_reviews
SELECT target_col, review_id, prof_id, trunc(stated)::INT AS rating, comment_clean, labeled, tag_columns
FROM (
    SELECT 'clarity' AS target_col, clarity_rating AS stated, * FROM encoded_reviews
    UNION ALL
    SELECT 'difficulty', difficulty_rating, * FROM encoded_reviews
)
WHERE prof_id IS NOT NULL AND comment_clean <> '' AND stated BETWEEN 1 AND 5
