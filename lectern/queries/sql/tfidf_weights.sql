-- uses: term_vocabulary
SELECT review_id, term, term_index, idf / sqrt(sum(idf * idf) OVER (PARTITION BY document)) AS weight
FROM term_uses
JOIN term_vocabulary USING (term)
