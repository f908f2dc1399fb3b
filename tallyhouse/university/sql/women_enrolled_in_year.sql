SELECT person_id, first_name || ' ' || surname1 || ' ' || surname2 AS full_name, subject_name
FROM enrolments JOIN subjects USING (subject_id) JOIN persons ON person_id = student_id
WHERE lower(strip_accents(sex)) = 'm' AND start_year = 2015
