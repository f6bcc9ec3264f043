-- uses: derived_reviews
SELECT
    prof_id,
    (row_number() OVER (PARTITION BY prof_id ORDER BY count(*) DESC, tag))::INT AS tag_rank,
    tag,
    count(*) AS tagged_rows,
    count(*) / all_rows AS row_share
FROM (SELECT prof_id, unnest(list_distinct(tag_list)) AS tag FROM derived_reviews)
JOIN (SELECT prof_id, count(*) AS all_rows FROM reviews GROUP BY prof_id) USING (prof_id)
GROUP BY prof_id, tag, all_rows
QUALIFY tag_rank <= 5
