-- uses: derived_reviews
WITH held AS MATERIALIZED (
    SELECT review, valid_clarity, valid_difficulty, unnest(list_distinct(tag_list)) AS tag
    FROM (SELECT row_number() OVER () AS review, * FROM derived_reviews)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_rows FROM held
)
SELECT
    a.tag AS tag_a,
    b.tag AS tag_b,
    count(*) AS pair_rows,
    count(*) * (SELECT count(*) FROM reviews) / (a.tag_rows * b.tag_rows) AS lift,
    avg(a.valid_clarity) AS avg_clarity,
    avg(a.valid_difficulty) AS avg_difficulty
FROM counted AS a
JOIN counted AS b ON a.review = b.review AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_rows, b.tag_rows
