-- uses: tag_uses
SELECT tag, count(*) AS tag_uses, avg(clarity_rating) AS avg_clarity, avg(difficulty_rating) AS avg_difficulty
FROM tag_uses
GROUP BY tag
