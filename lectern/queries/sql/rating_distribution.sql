-- uses: target_ratings
SELECT
    rating,
    count(*) FILTER (target_col = 'clarity') AS clarity_count,
    count(*) FILTER (target_col = 'difficulty') AS difficulty_count,
    round_even(10000 * clarity_count / greatest(sum(clarity_count) OVER (), 1), 0) / 100 AS clarity_share_pct,
    round_even(10000 * difficulty_count / greatest(sum(difficulty_count) OVER (), 1), 0) / 100 AS difficulty_share_pct
FROM target_ratings
WHERE rating IS NOT NULL
GROUP BY rating
