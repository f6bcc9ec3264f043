-- uses: cleaned_reviews
SELECT
    raw_tag,
    column_name,
    (dense_rank() OVER (ORDER BY column_name) - 1)::INT AS column_index,
    raw_tag = max(raw_tag) OVER (PARTITION BY column_name) AS is_owner,
    row_count
FROM (
    SELECT
        raw_tag,
        'tag_' || coalesce(nullif(lower(trim(regexp_replace(raw_tag, '[^0-9A-Za-z]+', '_', 'g'), '_')), ''), 'unknown')
            AS column_name,
        count(*) AS row_count
    FROM (SELECT unnest(list_distinct(tags)) AS raw_tag FROM cleaned_reviews)
    GROUP BY raw_tag
)
