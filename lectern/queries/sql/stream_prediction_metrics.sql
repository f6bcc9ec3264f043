-- uses: usable_predictions, ratings
WITH latest AS (
    SELECT DISTINCT ON (run_id, target_col, model, k, review_id) *
    FROM usable_predictions
    ORDER BY scored_at DESC, predicted_rating DESC, true_rating DESC
), per_rating AS (
    SELECT
        run_id, target_col, model, k, rating,
        count(*) AS scored_reviews,
        avg((true_rating = predicted_rating)::INT) AS accuracy,
        avg(abs(true_rating - predicted_rating)) AS mae,
        2 * count_if(true_rating = rating AND predicted_rating = rating)
            / nullif(count_if(true_rating = rating) + count_if(predicted_rating = rating), 0) AS f1
    FROM latest, ratings
    GROUP BY ALL
)
SELECT run_id, target_col, model, k, scored_reviews, accuracy, avg(f1) AS macro_f1, mae FROM per_rating GROUP BY ALL
