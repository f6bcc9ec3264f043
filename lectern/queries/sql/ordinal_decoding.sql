SELECT
    score_id,
    review_id,
    [part / list_sum(parts) FOR part IN parts] AS probabilities,
    list_position(probabilities, list_max(probabilities)) AS predicted,
    list_min(differences) < 0 AS crossed
FROM (
    SELECT
        *,
        [least(greatest(score, 0), 1) FOR score IN scores] AS p,
        CASE WHEN len(scores) = 4 AND list_count(scores) = 4
            THEN [1 - p[1], p[1] - p[2], p[2] - p[3], p[3] - p[4], p[4]]
        END AS differences,
        [greatest(difference, 0) FOR difference IN differences] AS parts
    FROM raw_scores
    WHERE model_family = 'ordinal'
)
