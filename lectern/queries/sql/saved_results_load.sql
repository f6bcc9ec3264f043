SELECT
    row_id, run_id, target_col, result_type, topic_count AS k, model,
    numbers[2] AS mean_accuracy, numbers[3] AS std_accuracy,
    numbers[4] AS mean_macro_f1, numbers[5] AS std_macro_f1,
    numbers[6] AS mean_mae, numbers[7] AS std_mae,
    numbers[8] AS accuracy, numbers[9] AS macro_f1, numbers[10] AS mae,
    (list_count(texts) - list_count(list_append(numbers[2:], topic_count)))::INT AS unreadable_values
FROM (
    SELECT
        *,
        [
            k, mean_accuracy, std_accuracy, mean_macro_f1, std_macro_f1, mean_mae, std_mae, accuracy, macro_f1, mae
        ] AS texts,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN texts
        ] AS numbers,
        CASE WHEN numbers[1] >= 1 AND numbers[1] = trunc(numbers[1]) THEN TRY_CAST(numbers[1] AS INT) END AS topic_count
    FROM saved_results
)
