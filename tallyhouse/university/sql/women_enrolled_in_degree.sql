SELECT DISTINCT person_id, first_name || ' ' || surname1 || ' ' || surname2 AS full_name
FROM enrolments JOIN subjects USING (subject_id) JOIN persons ON person_id = student_id
WHERE lower(strip_accents(sex)) = 'm'
    AND lower(strip_accents(degree_name)) = 'grado en ingenieria informatica (plan 2015)'
