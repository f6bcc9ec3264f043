-- uses: term_uses
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
    doc_count,
    ln((1 + n) / (1 + doc_count)) + 1 AS idf
FROM (
    FROM (SELECT term, count(*) AS doc_count FROM term_uses GROUP BY term),
        (SELECT count(*) AS n FROM clarity_documents)
    WHERE doc_count BETWEEN 200 AND 0.6 * n
    ORDER BY doc_count DESC, term
    LIMIT 200000
)
