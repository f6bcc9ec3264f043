-- uses: saved_results_load
SELECT run_id, target_col, row_id, model, k, mean_accuracy, mean_macro_f1, mean_mae
FROM saved_results_load
WHERE result_type = 'cv_summary' AND k IS NOT NULL
