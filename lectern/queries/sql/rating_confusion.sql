-- uses: ratings
SELECT
    *,
    row_count / greatest(sum(row_count) OVER (PARTITION BY run_id, target_col, model, k, true_rating), 1) AS row_share
FROM (
    SELECT run_id, target_col, model, k, true_rating, predicted_rating, count(review_id) AS row_count
    FROM (
        SELECT DISTINCT run_id, target_col, model, k, truth.rating AS true_rating, answer.rating AS predicted_rating
        FROM predictions, ratings AS truth, ratings AS answer
    )
    NATURAL LEFT JOIN predictions
    GROUP BY ALL
)
