-- uses: tag_vocabulary
SELECT
    line_id,
    review_id,
    [list_contains(tags, spelling)::INT FOR spelling IN owners] AS flags,
    len([tag FOR tag IN list_distinct(tags) IF NOT list_contains(owners, tag)])::INT AS ignored_tags,
    len(tags) > 0 AS labeled
FROM judged_reviews, (SELECT ARRAY(SELECT raw_tag FROM tag_vocabulary WHERE is_owner ORDER BY column_index) AS owners)
WHERE status = 'ok'
