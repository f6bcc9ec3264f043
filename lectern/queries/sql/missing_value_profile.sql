-- uses: derived_reviews
SELECT
    column_name,
    (row_number() OVER (ORDER BY missing_rows DESC, column_name))::INT AS missing_rank,
    missing_rows,
    100 * missing_rows / (SELECT greatest(count(*), 1) FROM reviews) AS missing_pct
FROM (
    UNPIVOT (
        SELECT
            count(*) - count(COLUMNS(['review_id', 'prof_id', 'clarity_rating', 'difficulty_rating', 'class_name'])),
            count(*) - count(posted_at) AS date_text,
            0 AS comment_text, 0 AS rating_tags, 0 AS word_count, 0 AS tag_list, 0 AS tag_count
        FROM derived_reviews
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing_rows
)
QUALIFY missing_rank <= 10
