WITH latest AS (
    SELECT DISTINCT ON (run_id, target_col, fold, k, model) *, CASE model WHEN 'linear_svc' THEN 2 ELSE 5 END AS folds
    FROM fold_scores
    WHERE accuracy + macro_f1 + mae IS NOT NULL
    ORDER BY logged_at DESC, accuracy DESC, macro_f1 DESC, mae
)
SELECT
    run_id, target_col,
    (count(*) OVER (PARTITION BY run_id, target_col))::INT AS finished_configs,
    k, model, avg(accuracy) AS mean_accuracy, avg(macro_f1) AS mean_macro_f1, avg(mae) AS mean_mae
FROM latest
WHERE fold BETWEEN 1 AND folds
GROUP BY run_id, target_col, k, model, folds
HAVING count(*) = folds
QUALIFY row_number() OVER (
    PARTITION BY run_id, target_col
    ORDER BY round(mean_accuracy, 9) DESC, round(mean_macro_f1, 9) DESC, round(mean_mae, 9), k, model
) = 1
