-- uses: tag_uses
SELECT
    tag,
    count(*) AS review_count,
    round_even(avg(100 * clarity_rating), 0) / 100 AS avg_clarity,
    round_even(avg(100 * difficulty_rating), 0) / 100 AS avg_difficulty
FROM tag_uses
GROUP BY tag
ORDER BY review_count DESC, tag
LIMIT 20
