-- uses: review_outcomes
SELECT line_id, outcome, review_id, prof_id, trunc(stated)::INT AS rating, comment_clean, tags
FROM review_outcomes
WHERE target_col = 'clarity' AND status = 'ok' AND outcome = 'kept'
UNION ALL BY NAME
SELECT line_id, CASE WHEN status = 'ok' THEN outcome ELSE status END AS outcome, review_id, prof_id
FROM review_outcomes
WHERE target_col = 'clarity' AND line_id IS NOT NULL AND review_outcomes.outcome <> 'kept'
