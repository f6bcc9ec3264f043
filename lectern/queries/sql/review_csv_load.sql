WITH split AS (
    SELECT line_id, ',' || line_text AS line, regexp_extract_all(line, ',("([^"]|"")*"|[^",]*)') AS pieces
    FROM review_csv
    WHERE line_text <> '' AND NOT starts_with(line_text, 'clarityRating,')
), records AS (
    SELECT
        line_id,
        CASE WHEN len(pieces) <= 8 AND array_to_string(pieces, '') = line THEN 'ok' ELSE 'malformed' END AS status,
        CASE WHEN status = 'ok' THEN [
            CASE WHEN NOT list_contains([
                '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ], field) THEN field END
            FOR field IN [
                CASE WHEN piece[2] = '"' THEN replace(piece[3:-2], '""', '"') ELSE piece[2:] END FOR piece IN pieces
            ]
        ] END AS fields,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN fields
        ] AS numbers,
        [CASE WHEN regexp_full_match(field, ' *\d+ *') THEN TRY_CAST(field AS BIGINT) END FOR field IN fields] AS ids
    FROM split
)
SELECT
    line_id, status, ids[6] AS review_id, ids[8] AS prof_id,
    numbers[1] AS clarity_rating, numbers[5] AS difficulty_rating,
    fields[2] AS class_name, fields[3] AS comment_text, fields[4] AS date_text, fields[7] AS rating_tags
FROM records
