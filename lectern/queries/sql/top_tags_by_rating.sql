-- uses: target_ratings, tag_frequency
SELECT target_col, rating, tag, count(*) AS tag_uses
FROM (SELECT target_col, rating, unnest(tag_list) AS tag FROM target_ratings WHERE rating IS NOT NULL)
WHERE tag IN (SELECT tag FROM tag_frequency WHERE tag_rank <= 10)
GROUP BY ALL
