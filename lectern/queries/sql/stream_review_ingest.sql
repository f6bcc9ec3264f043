-- uses: review_versions
SELECT
    * EXCLUDE (fetched_at, fetch_id, edge_no),
    count(*) OVER review AS versions_seen,
    min(fetched_at) OVER review AS first_seen_at,
    max(fetched_at) OVER review AS last_seen_at
FROM review_versions
WINDOW review AS (PARTITION BY review_id)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, fetch_id DESC, edge_no DESC) = 1
