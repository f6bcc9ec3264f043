-- uses: target_ratings
SELECT
    target_col,
    trunc(rating)::INT AS rating,
    count(*) AS review_rows,
    avg(word_count) AS avg_words,
    median(word_count) AS median_words,
    max(word_count) AS max_words,
    avg(tag_count) AS avg_tags
FROM target_ratings
WHERE rating BETWEEN 1 AND 5
GROUP BY 1, 2
