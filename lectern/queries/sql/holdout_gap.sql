-- uses: saved_candidates
SELECT DISTINCT ON (tested.row_id)
    tested.row_id, run_id, target_col, model, k, accuracy, macro_f1, mae,
    partner.row_id AS summary_row_id,
    accuracy - partner.mean_accuracy AS accuracy_gap,
    macro_f1 - partner.mean_macro_f1 AS macro_f1_gap,
    mae - partner.mean_mae AS mae_gap
FROM saved_results_load AS tested
LEFT JOIN saved_candidates AS partner USING (run_id, target_col, model, k)
WHERE result_type IN ('test', 'test_row')
ORDER BY partner.row_id
