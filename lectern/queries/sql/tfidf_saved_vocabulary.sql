-- uses: term_uses
SELECT
    review_id,
    coalesce(known, []) AS known_terms,
    [idf / norm FOR idf IN coalesce(idfs, [])] AS term_weights,
    (len(terms) - len(known_terms))::INT AS unknown_terms
FROM clarity_documents
LEFT JOIN (
    SELECT document, list(term ORDER BY term) AS known, list(idf ORDER BY term) AS idfs, sqrt(sum(idf * idf)) AS norm
    FROM term_uses JOIN saved_topics USING (term)
    GROUP BY document
) USING (document)
