SELECT min(first_name) AS first_name, count(DISTINCT person_id) AS n_women
FROM enrolments JOIN persons ON person_id = student_id
WHERE lower(strip_accents(sex)) = 'm'
GROUP BY lower(strip_accents(persons.first_name))
