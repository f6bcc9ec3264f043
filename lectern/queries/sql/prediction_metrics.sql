-- uses: rating_tallies
SELECT run_id, target_col, model, k, scored_rows, all_rows - scored_rows AS skipped_rows, accuracy, macro_f1, mae
FROM (SELECT run_id, target_col, model, k, count(*) AS all_rows FROM predictions GROUP BY ALL)
NATURAL JOIN (
    SELECT
        run_id, target_col, model, k,
        sum(support)::BIGINT AS scored_rows,
        avg(2 * correct / nullif(support + answers, 0)) AS macro_f1
    FROM rating_tallies
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        run_id, target_col, model, k,
        avg((true_rating = predicted_rating)::INT) AS accuracy,
        avg(abs(true_rating - predicted_rating)) AS mae
    FROM usable_predictions
    GROUP BY ALL
)
