-- uses: review_csv_load
-- Stored reviews have no line_id; exported records have one.
SELECT
    *,
    CASE
        WHEN regexp_full_match(lower(comment_text), '[\t-\r\x{85}\pZ]*no comments[\t-\r\x{85}\pZ]*') THEN 'no_comments'
        WHEN regexp_matches(comment_text, '&(#\p{Nd}+|#x[0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]+);') THEN 'html_entity'
    END AS noise,
    trim(regexp_replace(
        regexp_replace(coalesce(comment_text, ''), '\p{Nd}+', ' ', 'g'), '[\t-\r\x{85}\pZ]+', ' ', 'g'
    )) AS comment_no_numbers,
    coalesce(trim(regexp_replace(array_to_string([
        CASE WHEN length(word) > 1 AND replace(word, word[1], '') = '' THEN ' ' ELSE word END
        FOR word IN regexp_extract_all(comment_no_numbers, '[\pL\pN_]+|.')
    ], ''), ' +', ' ', 'g')), '') AS comment_clean,
    [
        tag FOR tag IN [
            regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            FOR piece IN string_split(coalesce(rating_tags, ''), '--')
        ]
        IF tag <> ''
    ] AS tags
FROM (FROM reviews UNION ALL BY NAME FROM review_csv_load)
