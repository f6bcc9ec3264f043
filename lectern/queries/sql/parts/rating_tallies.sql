-- uses: ratings, usable_predictions
SELECT
    run_id, target_col, model, k, rating,
    count(*) FILTER (true_rating = rating) AS support,
    count(*) FILTER (predicted_rating = rating) AS answers,
    count(*) FILTER (true_rating = rating AND predicted_rating = rating) AS correct
FROM (SELECT DISTINCT run_id, target_col, model, k, rating FROM predictions, ratings)
LEFT JOIN usable_predictions USING (run_id, target_col, model, k)
GROUP BY ALL
