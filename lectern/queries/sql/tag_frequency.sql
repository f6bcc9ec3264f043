-- uses: tag_uses
SELECT
    tag,
    (row_number() OVER (ORDER BY count(*) DESC, tag))::INT AS tag_rank,
    count(*) AS tag_uses,
    round_even(10000 * count(*) / (SELECT count(*) FROM reviews), 0) / 100 AS share_pct
FROM tag_uses
GROUP BY tag
