-- uses: derived_reviews
SELECT unnest(tag_list) AS tag, clarity_rating, difficulty_rating FROM derived_reviews
