-- uses: model_ready_reviews
-- DuckDB has no compatibility decomposition, so the Latin ligatures are spelled out.
SELECT
    row_number() OVER () AS document,
    review_id,
    prof_id,
    rating,
    regexp_extract_all(folded, '[\pL\pN_]{3,}') AS all_words,
    [word FOR word IN all_words IF NOT list_contains(ignored, word)] AS tokens,
    list_sort(list_distinct(
        tokens
        || [concat_ws(' ', run[1], run[2]) FOR run IN list_zip(tokens, tokens[2:], true)]
        || [concat_ws(' ', run[1], run[2], run[3]) FOR run IN list_zip(tokens, tokens[2:], tokens[3:], true)]
    )) AS terms
FROM (
    SELECT
        *,
        ARRAY(SELECT word FROM stop_words) AS ignored,
        strip_accents(lower(comment_clean))
            .replace('ﬀ', 'ff').replace('ﬁ', 'fi').replace('ﬂ', 'fl')
            .replace('ﬃ', 'ffi').replace('ﬄ', 'ffl') AS folded
    FROM model_ready_reviews
    WHERE target_col = 'clarity'
)
