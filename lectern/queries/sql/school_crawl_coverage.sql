-- uses: professor_collection
WITH found AS (SELECT school_id, prof_id, school_name FROM professor_collection JOIN professor_pages USING (fetch_id))
SELECT *, claimed_total - professors_found AS shortfall
FROM (
    SELECT
        school_id,
        school_code,
        (SELECT count(DISTINCT walk_id) FROM professor_pages WHERE school_id = schools.school_id) AS walks,
        (SELECT count(*) FROM professor_pages WHERE school_id = schools.school_id) AS fetches,
        (
            SELECT count(*) FROM parsed_professor_pages WHERE school_id = schools.school_id AND NOT good
        ) AS failed_fetches,
        (SELECT count(DISTINCT prof_id) FROM found WHERE school_id = schools.school_id) AS professors_found,
        (
            SELECT count(DISTINCT prof_id) FROM found
            WHERE school_id = schools.school_id AND school_name NOT IN ('', schools.school_name)
        ) AS foreign_professors,
        (
            SELECT (listing ->> '$.resultCount')::BIGINT FROM parsed_professor_pages
            WHERE school_id = schools.school_id AND good ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
        ) AS claimed_total
    FROM schools
)
