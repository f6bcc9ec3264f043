-- uses: derived_reviews
SELECT
    count(*) AS row_count,
    11 AS column_count,
    count(DISTINCT prof_id) AS unique_professors,
    count(DISTINCT class_name) AS unique_classes,
    min(posted_at) AS date_min,
    max(posted_at) AS date_max,
    round_even(avg(100 * word_count), 0) / 100 AS avg_words_per_review,
    round_even(avg(100 * tag_count), 0) / 100 AS avg_tags_per_review
FROM derived_reviews
