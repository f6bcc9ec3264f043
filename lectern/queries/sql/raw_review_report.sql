-- uses: tag_frequency
SELECT 'most_common_tag' AS metric, NULL::DOUBLE AS value_number, min(tag) AS value_text
FROM tag_frequency
WHERE tag_rank = 1
UNION ALL
SELECT 'clarity_mean', round_even(avg(clarity_rating), 3), NULL FROM reviews
UNION ALL
SELECT 'difficulty_mean', round_even(avg(difficulty_rating), 3), NULL FROM reviews
UNION ALL
SELECT 'clarity_difficulty_corr', round_even(nullif(corr(clarity_rating, difficulty_rating), 'NaN'), 3), NULL
FROM reviews
UNION ALL
SELECT 'median_words_per_review', trunc(median(word_count)), NULL FROM derived_reviews
UNION ALL
SELECT 'tagged_review_share_pct', round_even(10000 * count_if(tag_count > 0) / count(*), 0) / 100, NULL
FROM derived_reviews
