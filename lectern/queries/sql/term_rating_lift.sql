-- uses: term_vocabulary
SELECT
    term,
    count(*) FILTER (list_contains(terms, term)) AS support,
    count(DISTINCT prof_id) FILTER (list_contains(terms, term)) AS professors,
    avg(rating) FILTER (list_contains(terms, term)) AS mean_when_present,
    avg(rating) FILTER (NOT list_contains(terms, term)) AS mean_when_absent,
    mean_when_present - mean_when_absent AS rating_lift
FROM term_vocabulary, clarity_documents
GROUP BY term
