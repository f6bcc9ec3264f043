-- uses: derived_reviews
SELECT 'clarity' AS target_col, clarity_rating AS rating, * FROM derived_reviews
UNION ALL
SELECT 'difficulty', difficulty_rating, * FROM derived_reviews
