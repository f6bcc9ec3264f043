SELECT
    run_id, target_col, fold, k, model,
    CASE WHEN count(logged_at) = 0 THEN 'missing' ELSE 'failed' END AS state,
    count(logged_at) AS logged_rows
FROM (
    FROM (SELECT DISTINCT run_id, target_col, model FROM fold_scores),
        unnest([1, 2, 3, 4, 5]) AS folds(fold),
        unnest([3, 5, 8, 10]) AS topic_counts(k)
    WHERE model <> 'linear_svc' OR (fold <= 2 AND k <= 5)
)
NATURAL LEFT JOIN fold_scores
GROUP BY run_id, target_col, fold, k, model
HAVING count(accuracy + macro_f1 + mae) = 0
