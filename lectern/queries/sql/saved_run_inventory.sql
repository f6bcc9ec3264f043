SELECT
    run_id,
    target_col,
    count(*) AS row_count,
    list_sort(list_distinct(list(result_type))) AS result_types,
    count(*) FILTER (result_type = 'cv_summary') AS summary_rows,
    count(*) FILTER (result_type IN ('test', 'test_row')) AS test_rows,
    summary_rows > 0 AS usable
FROM saved_results
GROUP BY run_id, target_col
