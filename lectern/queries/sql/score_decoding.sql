SELECT
    score_id,
    review_id,
    model_family,
    (CASE WHEN unclipped < 1 THEN 1 WHEN unclipped > 5 THEN 5 ELSE unclipped END)::INT AS predicted,
    unclipped NOT BETWEEN 1 AND 5 AS clipped
FROM (
    SELECT
        *,
        CASE
            WHEN list_count(scores) <> len(scores) THEN NULL
            WHEN model_family = 'regressor' AND len(scores) = 1 THEN round_even(scores[1], 0)
            WHEN model_family = 'classifier' AND len(scores) = 5 THEN list_position(scores, list_max(scores))
        END AS unclipped
    FROM raw_scores
    WHERE model_family IN ('regressor', 'classifier')
)
