-- uses: cv_summary_ranking
SELECT run_id, target_col, 'cv_fold' AS result_type, fold, k, model, accuracy, macro_f1, mae FROM fold_scores
UNION ALL BY NAME
SELECT 'cv_summary' AS result_type, * EXCLUDE (fold_rows, config_rank, is_best) FROM cv_summary_ranking
