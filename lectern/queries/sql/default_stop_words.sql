-- uses: clarity_documents
WITH english AS (
    SELECT DISTINCT word FROM stop_words WHERE list_name = 'english'
), campus AS (
    SELECT word, count(DISTINCT school_id) AS schools
    FROM (SELECT school_id, strip_accents(lower(school_code || ' ' || school_name)) AS folded FROM schools),
        unnest(regexp_extract_all(folded, '[\pL\pN_]{3,}')) AS found(word)
    GROUP BY word
), uses AS (
    SELECT word, count(*) AS times, count(DISTINCT document) AS documents
    FROM clarity_documents, unnest(all_words) AS found(word)
    GROUP BY word
)
SELECT
    word,
    english.word IS NOT NULL AS is_english,
    coalesce(schools, 0) AS school_count,
    coalesce(times, 0) AS occurrences,
    coalesce(documents, 0) AS doc_count
FROM english FULL JOIN campus USING (word) LEFT JOIN uses USING (word)
