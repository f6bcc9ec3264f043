"""Brute-force DuckDB SQL reference implementations that the tests compare with the exact corpus queries."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = (
    rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x20\x09-\x0D]+')"
)

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, place, line, translate(trim(line, E' \t\n\f\r' || chr(11)), {_LOWER}) AS line_key
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS cut(line, place)
), owners AS (
    SELECT line_key, max(doc_id) AS owner
    FROM lines
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (owner <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(owner, doc_id) = doc_id), ''))
        AS kept_sha256
FROM lines LEFT JOIN owners USING (line_key)
GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1), {_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule_host || rule_path) DESC
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', run[1], run[2], run[3], run[4], run[5]) AS shingle
    FROM (
        SELECT doc_id, unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:])[:greatest(len(w) - 4, 1)]) AS run
        FROM (SELECT doc_id, {_WORDS} AS w FROM documents)
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT
    doc_id,
    size AS n_shingles,
    min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""

WORD_COUNT_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' ')) AS token FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
"""Reference for the exact language-model score columns. DuckDB lacks CRC-32, so ``folds`` supplies the holdout split."""
