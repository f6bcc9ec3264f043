-- uses: derived_reviews
SELECT DISTINCT
    month_start,
    count(*) OVER this_month AS review_rows,
    avg(valid_clarity) OVER this_month AS avg_clarity,
    avg(valid_difficulty) OVER this_month AS avg_difficulty,
    avg((tag_count > 0)::INT) OVER this_month AS tagged_share,
    avg(valid_clarity) OVER twelve_months AS clarity_12m,
    avg(valid_difficulty) OVER twelve_months AS difficulty_12m
FROM (SELECT *, date_trunc('month', posted_at)::DATE AS month_start FROM derived_reviews WHERE posted_at IS NOT NULL)
WINDOW
    this_month AS (PARTITION BY month_start),
    twelve_months AS (ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
