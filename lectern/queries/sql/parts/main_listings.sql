SELECT DISTINCT ON (prof_id) prof_id, school_name, department
FROM professors
ORDER BY num_ratings DESC NULLS LAST, school_name NULLS LAST, department NULLS LAST
