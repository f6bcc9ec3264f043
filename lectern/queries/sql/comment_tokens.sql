-- uses: clarity_documents
SELECT review_id, prof_id, tokens, terms FROM clarity_documents
