-- uses: walk_endings
SELECT walk.walk_id AS walk_id, walk.subject AS prof_id, * EXCLUDE (walk, fetch_ids)
FROM walk_endings
WHERE walk.crawl = 'reviews'
