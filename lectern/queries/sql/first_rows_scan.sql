-- uses: review_csv_load
SELECT line_id, (row_number() OVER (ORDER BY line_id))::INT AS row_no, * EXCLUDE (line_id, status)
FROM review_csv_load
WHERE status = 'ok'
QUALIFY row_no <= 500
