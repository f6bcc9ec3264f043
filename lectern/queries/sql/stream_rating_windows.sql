-- uses: derived_reviews
SELECT
    date_trunc('week', posted_at)::TIMESTAMP - to_days(days_back) AS window_start,
    window_start + INTERVAL 28 DAY AS window_end,
    count(*) AS review_rows,
    avg(valid_clarity) AS avg_clarity,
    avg(valid_difficulty) AS avg_difficulty
FROM derived_reviews, unnest([0, 7, 14, 21]) AS starts(days_back)
WHERE posted_at IS NOT NULL
GROUP BY 1
