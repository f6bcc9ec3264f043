-- uses: derived_reviews, main_listings
SELECT
    CASE grouping(school_name, department) WHEN 0 THEN 'department' WHEN 1 THEN 'school' ELSE 'all' END AS grain,
    school_name,
    department,
    count(*) AS review_rows,
    count(DISTINCT prof_id) AS professors,
    avg(valid_clarity) AS avg_clarity,
    avg(valid_difficulty) AS avg_difficulty
FROM derived_reviews
LEFT JOIN main_listings USING (prof_id)
GROUP BY ROLLUP (school_name, department)
