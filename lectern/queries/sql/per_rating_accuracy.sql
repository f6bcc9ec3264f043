-- uses: rating_tallies
SELECT
    run_id, target_col, model, k, rating AS true_rating, support,
    correct AS correct_predictions,
    correct / greatest(support, 1) AS accuracy_when_true
FROM rating_tallies
