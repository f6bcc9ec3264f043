-- uses: rating_tallies
WITH lines AS (
    SELECT
        run_id, target_col, model, k, rating::VARCHAR AS label,
        correct / greatest(answers, 1) AS precision_value,
        correct / greatest(support, 1) AS recall_value,
        2 * correct / greatest(support + answers, 1) AS f1_value,
        support
    FROM rating_tallies
)
FROM lines
UNION ALL
SELECT
    run_id, target_col, model, k, 'accuracy', NULL, NULL,
    sum(correct) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM rating_tallies
GROUP BY run_id, target_col, model, k
UNION ALL
SELECT run_id, target_col, model, k, 'macro avg', avg(COLUMNS('_value')), sum(support)::BIGINT
FROM lines
GROUP BY run_id, target_col, model, k
UNION ALL
SELECT
    run_id, target_col, model, k, 'weighted avg',
    sum(support * COLUMNS('_value')) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM lines
GROUP BY run_id, target_col, model, k
