-- uses: clarity_documents
SELECT document, review_id, prof_id, rating, unnest(terms) AS term FROM clarity_documents
