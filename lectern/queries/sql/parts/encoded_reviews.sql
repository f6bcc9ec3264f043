-- uses: cleaned_reviews, tag_vocabulary
SELECT
    *,
    len(tags) > 0 AS labeled,
    ARRAY(
        SELECT column_name FROM tag_vocabulary WHERE is_owner AND list_contains(tags, raw_tag) ORDER BY column_name
    ) AS tag_columns
FROM cleaned_reviews
