SELECT person_id, tax_id, subject_name, start_year, end_year
FROM enrolments JOIN subjects USING (subject_id) JOIN persons ON person_id = student_id
WHERE tax_id IS NOT NULL AND start_year IS NOT NULL
