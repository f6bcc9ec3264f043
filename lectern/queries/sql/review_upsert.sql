-- uses: stream_review_ingest
SELECT *, 'kept' AS change FROM reviews ANTI JOIN stream_review_ingest USING (review_id)
UNION ALL
SELECT
    * EXCLUDE (versions_seen, first_seen_at, last_seen_at),
    CASE WHEN review_id IN (SELECT review_id FROM reviews) THEN 'replaced' ELSE 'inserted' END
FROM stream_review_ingest
