SELECT
    *,
    CASE WHEN regexp_full_match(replace(date_text, ' UTC', ''), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}')
        THEN make_timestamp(epoch_us(try_strptime(replace(date_text, ' UTC', ''), '%Y-%m-%d %H:%M:%S %z')))
    END AS posted_at,
    len(regexp_extract_all(coalesce(comment_text, ''), '[^\t-\r\x{85}\pZ]+'))::INT AS word_count,
    [
        array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(tag, '[\p{Lu}\p{Ll}\p{Lt}]+|.')], ''
        )
        FOR tag IN [
            trim(regexp_replace(piece, '[\t-\r\x{85}\pZ]+', ' ', 'g'))
            FOR piece IN string_split(coalesce(rating_tags, ''), '--')
        ]
        IF tag <> ''
    ] AS tag_list,
    len(tag_list)::INT AS tag_count,
    CASE WHEN clarity_rating BETWEEN 1 AND 5 THEN clarity_rating END AS valid_clarity,
    CASE WHEN difficulty_rating BETWEEN 1 AND 5 THEN difficulty_rating END AS valid_difficulty
FROM reviews
