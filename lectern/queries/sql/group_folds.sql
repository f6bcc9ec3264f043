-- uses: model_ready_reviews
WITH RECURSIVE queue AS (
    SELECT
        target_col,
        prof_id,
        count(*) AS row_count,
        row_number() OVER (PARTITION BY target_col ORDER BY count(*) DESC, prof_id) AS turn
    FROM model_ready_reviews
    GROUP BY target_col, prof_id
), loads AS (
    SELECT DISTINCT target_col, 1::BIGINT AS turn, [0, 0, 0, 0, 0]::BIGINT[] AS five, [0, 0]::BIGINT[] AS two FROM queue
    UNION ALL
    SELECT
        target_col,
        turn + 1,
        list_transform(five, lambda size, fold: size + row_count * (fold = list_position(five, list_min(five)))::INT),
        list_transform(two, lambda size, fold: size + row_count * (fold = list_position(two, list_min(two)))::INT)
    FROM loads
    JOIN queue USING (target_col, turn)
)
SELECT
    target_col, prof_id, row_count,
    list_position(five, list_min(five)) AS fold,
    list_position(two, list_min(two)) AS fold_of_two
FROM queue
JOIN loads USING (target_col, turn)
