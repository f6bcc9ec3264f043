-- uses: review_outcomes
SELECT target_col, outcome, stage::INT AS stage, count(review_id) AS row_count, count(DISTINCT prof_id) AS professors
FROM (
    FROM unnest(['clarity', 'difficulty']) AS targets(target_col), unnest([
        'no_comments', 'html_entity', 'missing_rating', 'missing_professor',
        'blank_comment', 'rating_out_of_range', 'kept'
    ]) WITH ORDINALITY AS stages(outcome, stage)
)
LEFT JOIN (FROM review_outcomes WHERE line_id IS NULL) USING (target_col, outcome)
GROUP BY ALL
