-- uses: professor_collection
SELECT *, NULL::TIMESTAMP AS refreshed_at, 'kept' AS change
FROM professors
ANTI JOIN professor_collection USING (prof_id)
UNION ALL
SELECT
    collected.* EXCLUDE (fetch_id, edge_no),
    fetched_at,
    CASE WHEN prof_id IN (SELECT prof_id FROM professors) THEN 'replaced' ELSE 'inserted' END
FROM professor_collection AS collected
JOIN professor_pages USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY prof_id ORDER BY fetched_at DESC, fetch_id DESC, edge_no DESC) = 1
