SELECT
    prof_id,
    to_base64(encode('Teacher-' || prof_id)) AS node_id,
    count(*) AS listings,
    greatest(ceil(max(num_ratings) / 20), 1)::BIGINT AS expected_pages,
    prof_id IN (SELECT prof_id FROM review_pages) AS attempted
FROM professors
GROUP BY prof_id
