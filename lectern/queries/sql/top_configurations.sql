-- uses: saved_candidates
SELECT
    run_id,
    target_col,
    (row_number() OVER (
        PARTITION BY run_id, target_col ORDER BY mean_accuracy DESC, mean_macro_f1 DESC, mean_mae, row_id
    ))::INT AS config_rank,
    * EXCLUDE (run_id, target_col)
FROM saved_candidates
QUALIFY config_rank <= 10
