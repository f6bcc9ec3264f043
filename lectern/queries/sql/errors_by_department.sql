-- uses: usable_predictions, main_listings
SELECT
    run_id, target_col, model, k, department,
    count(*) AS scored_rows,
    avg((predicted_rating = true_rating)::INT) AS accuracy,
    avg(abs(predicted_rating - true_rating)) AS mae,
    avg(predicted_rating - true_rating) AS bias
FROM usable_predictions
LEFT JOIN main_listings USING (prof_id)
GROUP BY ALL
