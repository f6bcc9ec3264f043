-- uses: term_uses, group_folds
WITH sides AS (
    SELECT prof_id, number::INT AS fold, group_folds.fold = number AS held_out
    FROM group_folds, range(1, 6) AS folds(number)
    WHERE target_col = 'clarity'
)
SELECT fold, term, doc_count, ln((1 + n) / (1 + doc_count)) + 1 AS idf, held_out_docs
FROM (
    SELECT fold, term, count(*) FILTER (NOT held_out) AS doc_count, count(*) FILTER (held_out) AS held_out_docs
    FROM term_uses JOIN sides USING (prof_id)
    GROUP BY ALL
)
JOIN (
    SELECT fold, count(*) AS n FROM clarity_documents JOIN sides USING (prof_id) WHERE NOT held_out GROUP BY fold
) USING (fold)
WHERE doc_count BETWEEN 200 AND 0.6 * n
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY doc_count DESC, term) <= 200000
