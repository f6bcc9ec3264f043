SELECT
    run_id, target_col, k, model,
    count(*) AS fold_rows,
    avg(accuracy) AS mean_accuracy, stddev_samp(accuracy) AS std_accuracy,
    avg(macro_f1) AS mean_macro_f1, stddev_samp(macro_f1) AS std_macro_f1,
    avg(mae) AS mean_mae, stddev_samp(mae) AS std_mae,
    (row_number() OVER (
        PARTITION BY run_id, target_col
        ORDER BY round(mean_accuracy, 9) DESC, round(mean_macro_f1, 9) DESC, round(mean_mae, 9), k, model
    ))::INT AS config_rank,
    config_rank = 1 AS is_best
FROM fold_scores
GROUP BY run_id, target_col, k, model
