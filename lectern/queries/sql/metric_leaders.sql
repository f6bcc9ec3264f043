-- uses: saved_candidates
SELECT run_id, target_col, selection_label, * EXCLUDE (run_id, target_col, selection_label)
FROM (
    (
        SELECT DISTINCT ON (run_id, target_col) 'Best by Accuracy' AS selection_label, * FROM saved_candidates
        ORDER BY mean_accuracy DESC, mean_macro_f1 DESC, mean_mae, row_id
    ) UNION ALL (
        SELECT DISTINCT ON (run_id, target_col) 'Best by Macro-F1', * FROM saved_candidates
        ORDER BY mean_macro_f1 DESC, mean_accuracy DESC, mean_mae, row_id
    ) UNION ALL (
        SELECT DISTINCT ON (run_id, target_col) 'Best by MAE', * FROM saved_candidates
        ORDER BY mean_mae, mean_accuracy DESC, mean_macro_f1 DESC, row_id
    )
)
